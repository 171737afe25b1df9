"""Regex detectors for the personal data (PII) entities that sanitisation redacts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.llm.text_spans import find_match_spans


class Detector(NamedTuple):
    """A Java regex and a validator for its matches. Texts without the substring ``needs`` are skipped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_values = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), to_luhn_value
    )
    checksum = F.aggregate(luhn_values, F.lit(0), lambda total, value: total + value)
    return F.when(F.length(_extract_digits(match)) <= 19, checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

# Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack overflows on very long character runs.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, needs="+"),
)


def detect_entity_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return the spans of all valid matches, sorted by start offset and then by detector order.

    Spans of different kinds may overlap. A null text has no spans.
    """
    span_arrays = []
    for rank, detector in enumerate(detectors):
        candidate_text = F.when(text.contains(detector.needs), text).otherwise("")
        span_arrays.append(
            annotate_spans(
                find_match_spans(candidate_text, detector.pattern, detector.is_valid),
                rank,
                detector.kind,
            )
        )
    return F.sort_array(F.concat(*span_arrays))


def annotate_spans(
    spans: Column,
    rank: int,
    kind: str,
    replacement_fn: Callable[[Column], Column] | None = None,
) -> Column:
    """Annotate spans with ``kind``, ``rank`` and ``replacement``, which defaults to the upper-case kind in brackets."""

    def annotate_span(span: Column) -> Column:
        replacement = (
            replacement_fn(span["value"])
            if replacement_fn
            else F.lit(f"[{kind.upper()}]")
        )
        fields = {
            "start": span["start"],
            "rank": F.lit(rank),
            "end": span["end"],
            "kind": F.lit(kind),
        }
        return F.struct(
            *[field.alias(name) for name, field in fields.items()],
            replacement.alias("replacement"),
        )

    return F.transform(spans, annotate_span)

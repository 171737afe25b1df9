"""All names, addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

from fitloom.llm import queries
from fitloom.llm.personal_data import DETECTORS, Detector
from fitloom.llm.sanitising import RedactionPolicy, find_revealing_terms, sanitise
from tests.llm import corpus
from tests.support import assert_rows, physical_plan

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Without its required character, a pattern cannot match and is very slow on long tokens.
REQUIRED_CHARS = {"email": "@", "ip": "."}

EMAIL_ADDRESS = "jo@clinic.example"
CLINIC_TEXTS = {
    1: f"Ask Zorblat at {EMAIL_ADDRESS} about Quellix and ward 77.",
    2: f"Ward 77 has Quellix, says ZORBLAT ({EMAIL_ADDRESS}).",
    3: f"{EMAIL_ADDRESS.upper()} is zorblat: 77 doses of Quellix",
    4: f"Write to {EMAIL_ADDRESS}; Zorblat gives Quellix in 77",
    5: "A stranger read about Quellix on page 77.",
    **{
        key: f"Ask at the clinic, for example about ward {key}."
        for key in range(100, 195)
    },
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_entities(text: str | None) -> list[tuple[str, int, int]]:
    patterns = [
        (kind, pattern)
        for kind, pattern in PII_PATTERNS.items()
        if REQUIRED_CHARS.get(kind, "") in (text or "")
    ]
    matches = [
        (kind, match)
        for kind, pattern in patterns
        for match in re.finditer(pattern, text or "")
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def mask_entities(text: str | None) -> str | None:
    parts, last_end = [], 0
    for kind, start, end in find_entities(text):
        if end > last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
            last_end = end
    return text and "".join(parts) + text[last_end:]


def sanitise_texts(
    spark, texts: dict, policy: RedactionPolicy = RedactionPolicy()
) -> dict:
    return dict(
        sanitise(corpus.create_documents(spark, texts), policy)
        .select("doc_id", "text")
        .collect()
    )


def test_detected_entities_match_reference_regexes(spark):
    fragments = [
        *"@.-+ (😀é\n\ufeff",
        "a",
        "b.c",
        "a@b.co",
        "1",
        "25",
        "256",
        "1.2.",
        "007",
    ]
    fragments += ["+1 (555) 010-9999", "4111 1111 1111 1111"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "é 10.0.0.1 😀 " * 5000,
        "a@" + "b." * 50_000 + "c",
        "1 " * 100_000,
        "+1" + " " * 100_000,
    ]
    result = sanitise(
        corpus.create_documents(spark, dict(enumerate(texts))),
        RedactionPolicy(min_texts=10**6),
    )
    for row in result.collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == find_entities(texts[row.doc_id])
        assert row.text == mask_entities(texts[row.doc_id])
    assert {kind for text in texts[:1500] for kind, _, _ in find_entities(text)} == set(
        PII_PATTERNS
    )


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    partial_disclosure = math.log((4 / 100) / (4 / 100 * 5 / 100)) / -math.log(4 / 100)
    expected = [("zorblat", 1.0, 4, True), ("jo", 1.0, 4, True)]
    expected += [
        ("quellix", partial_disclosure, 5, False),
        ("77", partial_disclosure, 5, False),
    ]
    assert_rows(
        find_revealing_terms(
            corpus.create_documents(spark, CLINIC_TEXTS),
            RedactionPolicy(generalise_from=0.9),
        ),
        expected,
    )


def test_revealing_terms_are_removed_or_generalised_in_all_documents(
    spark, without_broadcasts
):
    assert sanitise_texts(
        spark,
        CLINIC_TEXTS,
        RedactionPolicy(generalise_from=0.9, broader_terms={"Quellix": "a drug"}),
    ) == CLINIC_TEXTS | {
        1: "Ask  at [EMAIL] about a drug and ward [NUMBER].",
        2: "Ward [NUMBER] has a drug, says  ([EMAIL]).",
        3: "[EMAIL] is : [NUMBER] doses of a drug",
        4: "Write to [EMAIL];  gives a drug in [NUMBER]",
        5: "A stranger read about a drug on page [NUMBER].",
    }


def test_duplicated_passage_does_not_affect_unrelated_documents(spark):
    duplicates = {
        key: f"Zorblat and Quellix, please write to {EMAIL_ADDRESS} before day {key}"
        for key in range(30)
    }
    unrelated_texts = {
        key: text for key, text in CLINIC_TEXTS.items() if key >= 100
    } | {50: CLINIC_TEXTS[5]}
    expected = {key: f"  Quellix,    [EMAIL]   {key}" for key in duplicates}
    assert (
        sanitise_texts(
            spark, duplicates | unrelated_texts, RedactionPolicy(generalise_from=0.5)
        )
        == expected | unrelated_texts
    )


def test_supports_custom_detectors_and_ignores_partial_word_matches(spark):
    policy = RedactionPolicy(
        detectors=[*DETECTORS, Detector("illness", "(?i)dragon pox")]
    )
    texts = {key: f"{key} unrelated scaly Dragon pox" for key in range(3)} | {
        9: "lated elated related"
    }
    assert sanitise_texts(spark, texts, policy) == {
        key: f"{key}   [ILLNESS]" for key in range(3)
    } | {9: texts[9]}


def test_removes_name_far_from_email_address(spark):
    body = "Ask at the clinic. " * 500
    long_texts = {
        key: f"Zorblat, ward {key}. {body}{EMAIL_ADDRESS}" for key in range(100, 103)
    }
    unrelated_texts = {key: text for key, text in CLINIC_TEXTS.items() if key >= 103}
    expected = {key: f", ward {key}. {body}[EMAIL]" for key in long_texts}
    assert (
        sanitise_texts(spark, long_texts | unrelated_texts)
        == expected | unrelated_texts
    )


def test_disclosure_counts_nearby_distant_and_duplicate_cooccurrences(
    spark, without_broadcasts
):
    long_text = f"Zorblat has Quellix. {'Ask at the clinic. ' * 14}{EMAIL_ADDRESS}"
    partial_disclosure = 1 - math.log(7 / 6) / math.log(102 / 6)
    expected = [
        ("zorblat", 1.0, 6, True),
        ("jo", 1.0, 6, True),
        ("quellix", partial_disclosure, 7, False),
    ]
    docs = corpus.create_documents(spark, CLINIC_TEXTS | {6: long_text, 7: long_text})
    assert_rows(
        find_revealing_terms(docs, RedactionPolicy(generalise_from=0.93)), expected
    )


def test_edge_case_documents_are_unchanged(odd_docs, no_docs):
    result = sanitise(odd_docs)
    assert result.columns == odd_docs.columns
    assert_rows(
        result.where("size(spans) = 0").drop("spans"), odd_docs.drop("spans").collect()
    )
    assert sanitise(no_docs).collect() == []


def test_query_processes_full_corpus_without_python_udfs(spark, sample_dir):
    texts = corpus.read_texts(sample_dir)
    result = queries.personal_data_spans(spark, sample_dir)
    rows = result.collect()
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = [":".join(map(str, span)) for span in find_entities(texts[row.doc_id])]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert not find_entities(row.sanitised_text)
        assert spans or row.sanitised_text == texts[row.doc_id]

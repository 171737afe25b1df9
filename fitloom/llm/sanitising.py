"""Information-theoretic sanitisation (after Sánchez and Batet, 2016), with built-in functions only.

Masking an address is not enough if the words around it give its owner away. An entity found in a share p of the
documents carries -log p of information. A term reveals as much of that as their pointwise mutual information, and
the quotient of the two is the term's *disclosure*. At 1, whoever reads the term knows that the entity is meant.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm import text_spans
from fitloom.llm.personal_data import (
    DETECTORS,
    Detector,
    detect_entity_spans,
    annotate_spans,
)
from fitloom.llm.tables import (
    adaptive_lookup_join,
    sparse_lookup_join,
    shuffle_lookup_join,
    nest_input_columns,
    unnest_input_columns,
)
from fitloom.runtime import with_columns_no_inline, materialize

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# The characters on either side that tell one wording of a mention from another.
_WORDING_CHARS = 8
_ENTITY_COLUMNS = ("texts_key", "n_entity", "is_reworded")


@dataclass(frozen=True)
class RedactionPolicy:
    """What to protect, and when a term gives too much of it away.

    A term occurs with an entity if one text holds both, however far apart, and that counts as evidence from
    ``min_texts`` different texts up. A term is removed from a disclosure of ``remove_from``. From
    ``generalise_from`` it is replaced by its entry in ``broader_terms``, or else by [NAME], [NUMBER] or [WORD].

    A disclosure below 1 also changes documents that do not mention the entity. It is therefore believed only of
    entities whose mentions are mostly worded differently, since one passage copied many times is one witness.
    """

    detectors: Sequence[Detector] = DETECTORS
    remove_from: float = 1.0
    generalise_from: float = 0.95
    min_texts: int = 3
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Mask the protected entities in each whole ``text``, and generalise or remove the terms that reveal them.

    Adds ``spans``, replacing a column of that name: each change's ``kind``, ``start`` and ``end`` in the original,
    and ``replacement``, by start and then by kind. Kinds are the detectors', ``removed`` and ``generalised``.
    A term inside an entity is not listed. All other columns are passed on.

    Every row stays, and no id is needed. A null text stays null and has no spans, like an empty one. Repeated rows
    get the same result; they count towards probabilities, but as one text of evidence. An empty table gives an
    empty result.
    """
    holding = sparse_lookup_join(
        _explode_terms(docs), find_revealing_terms(docs, policy), "term"
    )
    counted = holding.groupBy("text_key", "term", "is_removed").count()
    by_text = counted.groupBy("text_key").agg(
        F.collect_list(F.when(F.col("is_removed"), F.col("term"))).alias("removed"),
        F.collect_list(F.when(~F.col("is_removed"), F.col("term"))).alias(
            "generalised"
        ),
        F.max("count").alias("uses"),
    )
    rows = sparse_lookup_join(
        nest_input_columns(docs, text_key=F.xxhash64("text")),
        materialize(by_text),
        "text_key",
        "left",
    )
    rows = with_columns_no_inline(
        rows, {"spans": _find_redaction_spans(F.col("row.text"), policy)}
    )
    spans = F.transform("spans", lambda span: span.dropFields("rank"))
    return unnest_input_columns(
        rows,
        {
            "text": text_spans.replace_spans(F.col("row.text"), F.col("spans")),
            "spans": spans,
        },
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each lower-case ``term`` over a threshold: its highest ``disclosure``, ``is_removed``, and its documents.

    The documents are counted in ``uses``. All counts cover the whole corpus, and are summed before they are shuffled.
    """
    n_docs = docs.count()
    lowest = min(policy.generalise_from, policy.remove_from)
    n_both = F.col("n_both")
    n_term = F.col("n_term")
    n_entity = F.col("n_entity")

    def disclosure(n_shared: Column) -> Column:
        # Mutual information is the entity's information, less what remains unknown once the term has been read.
        return 1 - F.try_divide(F.log(n_term / n_shared), F.log(n_docs / n_entity))

    # A pair needs no counting if it would stay below the threshold even with the term in all of the entity's documents.
    possible = _build_co_occurrences(docs, policy).where(disclosure(n_entity) >= lowest)
    pairs = possible.groupBy(
        "texts_key", "n_entity", "is_reworded", "term", "n_term"
    ).agg(F.sum("n_copies").alias("n_both"), F.count("*").alias("n_texts"))
    believed = pairs.where(
        (F.col("n_texts") >= policy.min_texts)
        & (F.col("is_reworded") | (n_both >= n_term))
    )
    terms = believed.groupBy("term").agg(
        F.max(disclosure(n_both)).alias("disclosure"), F.max(n_term).alias("uses")
    )
    over = terms.where(F.col("disclosure") >= lowest)
    return materialize(
        over.withColumn("is_removed", F.col("disclosure") >= policy.remove_from)
    )


def _build_co_occurrences(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """A row for each recurring entity and recurring term of each distinct whole text, with the documents of each."""
    holders = materialize(_find_recurring_entities(docs, policy))
    frequencies = _explode_terms(docs).groupBy("term").agg(F.count("*").alias("n_term"))
    recurring = materialize(
        frequencies.where(F.col("n_term") >= policy.min_texts)
    ).withColumn("uses", F.col("n_term"))

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    texts = sparse_lookup_join(keyed, holders.select("text_key", "uses"), "text_key")
    terms = (
        _explode_terms(texts)
        .groupBy("text_key", "term")
        .agg(F.count("*").alias("n_copies"))
    )
    paired = adaptive_lookup_join(
        shuffle_lookup_join(terms, recurring, "term"), holders, "text_key"
    )
    return paired.select(
        "term", "n_term", "n_copies", F.inline(F.arrays_zip(*_ENTITY_COLUMNS))
    )


def _find_recurring_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For each text that holds entities with enough evidence: an array for each of their columns.

    Entities that occur in exactly the same texts are revealed by the same terms. They are listed once, by a hash of
    those texts, so a long list of addresses costs no more than one address.
    """
    mentions = materialize(_extract_entity_mentions(docs, policy))
    n_rows = F.count_distinct("row_no")
    n_texts = F.count_distinct("text_key")
    entities = mentions.groupBy("entity").agg(
        F.expr("bit_xor(DISTINCT text_key)").alias("texts_key"),
        n_rows.alias("n_entity"),
        n_texts.alias("n_texts"),
        (
            F.count_distinct("wording")
            >= F.greatest(n_texts / 2, F.lit(policy.min_texts))
        ).alias("is_reworded"),
        F.count("*").alias("uses"),
    )
    has_evidence = F.col("n_texts") >= policy.min_texts
    recurring = sparse_lookup_join(
        mentions, materialize(entities.where(has_evidence).drop("n_texts")), "entity"
    )
    held = F.collect_set(F.struct(*_ENTITY_COLUMNS))
    by_text = recurring.groupBy("text_key").agg(
        held.alias("held"), F.count("*").alias("uses")
    )
    return by_text.select(
        "text_key",
        "uses",
        *[F.col("held")[name].alias(name) for name in _ENTITY_COLUMNS]
    )


def _extract_entity_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """A row for each entity found, with a hash of its wording."""

    def described(excerpt: Callable[[Column, Column], Column]) -> Column:
        def around(span: Column, n_chars: int) -> Column:
            return excerpt(
                F.greatest(span["start"] + 1 - n_chars, F.lit(0)),
                span["end"] + 1 + n_chars,
            )

        return F.transform(
            "spans",
            lambda span: F.struct(
                F.xxhash64(
                    span["kind"], F.lower(F.translate(around(span, 0), " ()-", ""))
                ).alias("entity"),
                F.xxhash64(around(span, _WORDING_CHARS)).alias("wording"),
            ),
        )

    found = with_columns_no_inline(
        docs.select("text"),
        {"spans": detect_entity_spans(F.col("text"), policy.detectors)},
    )
    # In a wording, the edge of the text counts as a blank.
    mentions = text_spans.with_text_slicer(
        F.concat(F.lit(" "), "text", F.lit(" ")), described
    )
    by_row = found.where(F.size("spans") > 0).select(
        F.monotonically_increasing_id().alias("row_no"),
        F.xxhash64("text").alias("text_key"),
        mentions.alias("found"),
    )
    return by_row.select("row_no", "text_key", F.inline_outer("found"))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _explode_terms(docs: DataFrame) -> DataFrame:
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    return keyed.select(
        "text_key", F.explode(_extract_terms(F.col("text"))).alias("term")
    )


def _find_redaction_spans(text: Column, policy: RedactionPolicy) -> Column:
    def term_spans(kind: str, replacement: Callable[[Column], Column]) -> Column:
        searched = F.when(F.size(kind) > 0, text).otherwise("")
        spans = text_spans.find_match_spans(
            searched,
            _TERM_PATTERN,
            lambda term: F.array_contains(F.col(kind), F.lower(term)),
        )
        return annotate_spans(spans, len(policy.detectors), kind, replacement)

    def generalised(term: Column) -> Column:
        by_shape = (
            F.when(term.rlike(r"\p{N}"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        entries = [
            F.lit(word)
            for narrow, broad in policy.broader_terms.items()
            for word in (narrow.lower(), broad)
        ]
        return (
            F.coalesce(F.create_map(*entries)[F.lower(term)], by_shape)
            if entries
            else by_shape
        )

    def unless_hidden(span: Column, reach: Column) -> Column:
        return F.when(
            (span["rank"] < len(policy.detectors)) | (span["end"] > reach), span
        )

    found = F.concat(
        detect_entity_spans(text, policy.detectors),
        term_spans("removed", lambda _: F.lit("")),
        term_spans("generalised", generalised),
    )
    return text_spans.let(
        F.sort_array(found),
        lambda spans: F.array_compact(
            F.zip_with(spans, text_spans.preceding_max_ends(spans), unless_hidden)
        ),
    )

"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.tokens import DEFAULT_VOCABULARY, resolve_vocabulary_path
from fitloom.runtime import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ach zu pf ü ge lich ö".split(),
    "fr": "é eau ou ment ç oi eux elle è ai".split(),
    "es": "ción ñ ado rr que ll ó ja os í".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row uses score ids part key size position spans term label node n_tokens rate shard kept seen".split()


def generate_prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate synthetic prose with eight words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_junk(seed: int, n_words: int = 80) -> str:
    text = generate_prose(seed, n_words)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
    ][seed % 3]


LONG_TEXT = generate_prose(99, 60_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c ", "en", None, 7),
    (4, "one", None, "a", None),
    (5, "ONE", "xx", "a", 3),
    (6, LONG_TEXT, "en", "a", 1),
    (7, "x" * 30_000 + " " + "1" * 30_000, "en", "a", 1),
    (
        8,
        "İß ΟΔΟΣ 😀😀 мир\xa0мир 世界。你好！e\u0301 <|endoftext|> <|ENDOFTEXT|> it's\x00 \u2028",
        "de",
        "b",
        1,
    ),
    (-9, generate_prose(1), "en", "b", 1),
    (10, generate_prose(1), "en", "b", 1),
    (11, generate_prose(2, lang="fr"), "fr", "b", 1),
    (11, generate_prose(2, lang="fr"), "fr", "b", 1),
    (None, generate_prose(3), "en", "b", 1),
    (None, None, None, None, None),
    (2**62, "a\n" * 3000, "es", "b", 1),
]


def create_documents(
    spark: SparkSession, texts: dict[int, str | None], lang: str | None = "en"
) -> DataFrame:
    return create_local_df(
        spark,
        [(doc_id, text, lang, "test", 0) for doc_id, text in texts.items()],
        SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        ],
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


@cache
def id_bytes(text: str | None) -> bytes:
    """Encode the full text directly with the tokenizer and return its token ids plus the EOS id as bytes."""
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def read_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def write_tables(output_dir: Path, **tables: DataFrame | pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(
            table.toArrow() if isinstance(table, DataFrame) else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, table: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql)

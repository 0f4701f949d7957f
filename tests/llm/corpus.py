"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñß" for vowel in "aeiouéö"
]
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names of the operators' internal columns, plus two names that require quoting.
COLLIDING_COLUMNS = (
    "_key _origin _record _slice _slices block cell digest draw entry host key label line_no lines "
    "node part place position range rank row row_hash seen source_text start states surplus "
    "text_hash value wrapper a.b c-d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "one",
    " two  words ",
    "No break here, but\x0bhere\x0cand\rhere.",
    "İstanbul ΟΔΟΣ ǅ ß 😀😀 漢字かな é \x00 nul",
    "▁ marked▁ ▁words ▁",
    "a a a a a a a a a",
    "x" * 5_000,
    "trailing line feed\n",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80, per_line: int = 20) -> str:
    """Generate sentences of random words. Different seeds produce unrelated text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    lines = (" ".join(words[n : n + per_line]) for n in range(0, n_words, per_line))
    return "\n".join(f"{line}." for line in lines)


def with_typos(text: str, count: int, seed: int) -> str:
    """Replace ``count`` randomly chosen words with typo tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from texts (numbered from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def with_colliding_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' column names, each set to its own name."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_names))
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dictionary keyed by id, asserting that ids are unique."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    """Assert that the columns added by :func:`with_colliding_columns` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)

"""Helpers for building small synthetic corpora and inspecting results."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
_SYLLABLES = "ba be ko lu mi na or pe ra si tu ven al in der sto".split()
_STOP_WORDS = "the of and to a in is that it for".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of text in which a few words are very frequent and most are rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions. Tuples fill the leading schema columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create English documents from a single source, using each text's index as its ID."""
    return create_corpus_df(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal ones, plus ``extra_names``."""
    internal_names = ("row", "doc", "key", "count", "size", "start", "odd.name")
    return df.withColumns(
        {name: F.lit("mine") for name in (*internal_names, *extra_names)}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())

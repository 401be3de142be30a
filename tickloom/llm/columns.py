"""Column expressions and DataFrame transformations shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NON_SPACE}+"

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
_MAX_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would run per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build_doc_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a non-null key that identifies a document and sorts in document order."""
    return F.struct(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(null_to_empty(text)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key, as ``doc``, and its ``text``."""
    return docs.select(
        build_doc_key().alias("doc"), null_to_empty("text").alias("text")
    )


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_columns` and append ``results``, replacing columns with the same names."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # In a single select, a lambda in the results could resolve an unpacked column as a lateral alias.
    with_results = packed.select("row", *_alias_columns(results))
    return with_results.select(
        *(F.col("row")[name].alias(name) for name in names), *results
    )


def deduplicate_by_key(packed: DataFrame, key: str) -> DataFrame:
    """Keep one packed row per ``key``, chosen deterministically."""
    selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return packed.groupBy(key).agg(selected_row.alias("row"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sample_by_hash(rows: DataFrame, sample_size: int, *keys: Column | str) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows, or all if fewer, by hashing ``keys``."""
    return rows.where(
        F.pmod(F.xxhash64(*keys), F.lit(max(rows.count(), 1))) < sample_size
    )

"""The CSV dialect shared by all outputs, and a matching reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.filesystem import escape_glob

# Use RFC 4180 quoting and disable trimming so strings round-trip unchanged.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written in :data:`CSV_DIALECT`, failing on a header mismatch or malformed row.

    ``path`` is a literal file or folder path, not a glob. Empty strings are read as null; all
    other values round-trip unchanged.
    """
    reader = spark.read.options(**CSV_DIALECT).schema(schema)
    return reader.csv(
        escape_glob(path), multiLine=True, mode="FAILFAST", enforceSchema=False
    )

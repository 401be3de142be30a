"""Read and write web pages as WARC archives, with payload deduplication."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import filesystem
from tickloom.llm.columns import let, null_to_empty
from tickloom.llm.warc_source import WarcDataSource
from tickloom.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _register_data_source(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
) -> DataFrame:
    """Read the records matching ``condition`` from an archive or a directory of archives.

    Predicates on header columns are evaluated before payloads are decoded. Corrupt archives raise
    an error.
    """
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        payload=payloads, partitionBytes=partition_bytes
    )
    records = reader.load(filesystem.as_uri(spark, path)).where(condition)
    # Spark 4.1 applies the filters last pushed into a loaded Python source to every later use of
    # it. Filters on generated columns are not pushed down, which makes the result safe to reuse.
    return records.select(F.inline(F.array(F.struct("*"))))


def write_pages(
    pages: DataFrame,
    path: str,
    crawl_date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    compression: str = "gzip",
) -> None:
    """Append one record per row (``page_id``, ``url``, ``html``) to the archives in ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response, and the others as revisits of it. All records are dated ``crawl_date``.

    A null ``html`` becomes an empty payload. A null ``url`` or ``page_id`` omits that header, and
    a null id sorts lowest. Rows with the same id and payload as a response are also responses.
    Long pages are not truncated, other columns are ignored, and empty input creates an empty
    directory.
    """
    payload = null_to_empty("html").cast("binary")
    df = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_groups = materialize(
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.isnotnull("copies") & ~F.col("page_id").eqNullSafe(
        F.col("response_id")
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = df.join(duplicate_groups, "content", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(crawl_date).alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), base32_sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("response_id")).alias("refers_to"),
        F.create_map(
            *(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")),
            *(F.lit("WARC-Profile"), F.when(is_revisit, REVISIT_PROFILE)),
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    _register_data_source(pages.sparkSession)
    writer = (
        records.write.format("warc").option("compression", compression).mode("append")
    )
    writer.save(filesystem.as_uri(pages.sparkSession, path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit, resolving each revisit to its response's payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (recomputed on read),
    ``record_type``, ``refers_to`` (the response's page id), ``url`` and ``payload``. If a
    revisit's response is not in ``path``, its payload columns and ``refers_to`` are null.
    """
    page_id = F.try_element_at("headers", F.lit(PAGE_ID_HEADER.lower())).try_cast(
        "bigint"
    )
    page_cols = (
        page_id.alias("page_id"),
        "record_type",
        F.col("target_uri").alias("url"),
    )
    payload_cols = ("payload_bytes", "payload_digest", "payload")
    responses = (
        read_records(spark, path, F.col("record_type") == "response")
        .select(*page_cols, "record_id", "payload")
        .withColumn("payload_bytes", F.length("payload").cast("bigint"))
        .withColumn("payload_digest", base32_sha1("payload"))
    )
    revisits = materialize(
        read_records(
            spark, path, F.col("record_type") == "revisit", payloads=False
        ).select(*page_cols, F.col("refers_to").alias("record_id"))
    )
    pages = responses.withColumn("refers_to", F.lit(None).cast("bigint"))
    if not revisits.isEmpty():
        referenced_responses = materialize(
            responses.join(
                materialize(revisits.select("record_id").distinct()), "record_id"
            )
            .select("record_id", F.col("page_id").alias("refers_to"), *payload_cols)
            .dropDuplicates(["record_id"])
        )
        pages = pages.unionByName(
            revisits.join(referenced_responses, "record_id", "left")
        )
    return pages.select(
        "page_id", *payload_cols[:2], "record_type", "refers_to", "url", "payload"
    )


def base32_sha1(content: Column | str) -> Column:
    """Compute the SHA-1 digest in the uppercase Base32 encoding used by WARC archives."""

    def hex_to_base32hex(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    base32hex_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        let(F.sha1(content), hex_to_base32hex),
        base32hex_alphabet,
        string.ascii_uppercase + "234567",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so revisits can reference responses and reruns give the same ids."""
    digest = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), F.hex("content"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

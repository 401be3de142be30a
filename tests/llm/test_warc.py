"""Test WARC round trips and that filter pushdown skips decoding excluded payloads."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as source

from tests.llm.corpora import generate_text, create_corpus_df, with_conflicting_columns
from tickloom.llm import warc
from tickloom.llm.queries import archived_pages
from tickloom.llm.warc_format import encode_record, scan_records
from tickloom.llm.warc_source import WarcReader, WarcWriter
from tickloom.sources.parquet import read_table

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
# The spoofed headers and records below are synthetic test data.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
ROWS = [
    (1, "http://a.example/", "<p>é😀</p>"),
    (3, "http://b.example/", "<p>é😀</p>"),
    (3, "http://b.example/", "<p>é😀</p>"),
    (None, "http://c.example/ü", "<p>é😀</p>"),
    (4, None, None),
    (5, "http://d.example/\r\nWARC-Type: revisit", ""),
    (6, "", FAKE_WARC_HEADER),
    (7, "http://e.example/", generate_text(0, 300_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(
    record_type: str, uri: str, block: bytes, compress: bool = False
) -> bytes:
    return encode_record(
        [("WARC-Type", record_type), ("WARC-Target-URI", uri)], block, compress
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, compression
):
    output_dir = str(tmp_path / "a crawl%20")
    pages_df = with_conflicting_columns(
        create_corpus_df(spark, ROWS, PAGE_SCHEMA), "payload", "copies"
    )
    warc.write_pages(pages_df, output_dir, compression=compression)
    revisits = {1: 3, None: 3, 4: 5}
    expected = [
        (page_id, len((html or "").encode()), digest(html))
        + ("revisit" if page_id in revisits else "response", revisits.get(page_id))
        + (url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for page_id, url, html in ROWS
    ]
    assert Counter(map(tuple, warc.read_pages(spark, output_dir).collect())) == Counter(
        expected
    )


def test_small_payloads_can_skip_deduplication_and_output_is_standard_gzip(
    spark, tmp_path
):
    warc.write_pages(
        create_corpus_df(spark, ROWS[:6], PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 2
    assert decompressed.count(b"\r\nWARC-Type: response\r\n") == 4


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_pages(create_corpus_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert warc.read_pages(spark, str(tmp_path / "new")).collect() == []


def test_filter_pushdown_skips_excluded_payloads_and_does_not_leak_across_queries(
    spark, tmp_path
):
    # Synthetic gzip member with a deliberately corrupted payload.
    corrupt_record = bytearray(
        make_warc_record(
            "resource", "b", generate_text(0, 9_000).encode(), compress=True
        )
    )
    corrupt_record[-2_000:-1_000] = bytes(1_000)
    valid_records = [
        make_warc_record("response", uri, b"body", compress=True) for uri in ("a", "c")
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        valid_records[0] + corrupt_record + valid_records[1]
    )

    responses_df = warc.read_records(spark, str(tmp_path), "record_type = 'response'")
    assert responses_df.where("target_uri = 'c'").count() == 1
    assert [row.payload for row in responses_df.collect()] == [b"body", b"body"]
    assert warc.read_records(spark, str(tmp_path), payloads=False).count() == 3
    with pytest.raises(PythonException, match=f"{zlib.error.__name__}|ends inside"):
        warc.read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "predicate, uris",
    [
        (source.In(("record_type",), ("request", "other")), ["b"]),
        (source.Not(source.StringStartsWith(("target_uri",), "a")), ["b"]),
        (source.Not(source.EqualTo(("refers_to",), "x")), []),
        (source.IsNull(("date",)), ["a", "b"]),
        (source.GreaterThan(("content_length",), 9), ["a"]),
    ],
)
def test_header_predicates_follow_sql_semantics(tmp_path, predicate, uris):
    content = make_warc_record("response", "a", b"0123456789") + make_warc_record(
        "request", "b", b""
    )
    (tmp_path / "one.warc").write_bytes(content)
    reader = WarcReader({"path": str(tmp_path)})
    payload_filter = source.IsNotNull(("payload",))
    assert reader.pushFilters([predicate, payload_filter]) == [payload_filter]
    batches = reader.read(reader.partitions()[0])
    assert [uri for batch in batches for uri in batch["target_uri"].to_pylist()] == uris


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives_and_raises_on_truncation(pack):
    def scan(content):
        return list(
            scan_records(io.BytesIO(content), lambda headers: "x" in headers, True)
        )

    first = make_warc_record("warcinfo", "a", FAKE_WARC_HEADER.encode())
    second = b"WARC/1.0\r\nwarc-type:metadata\r\nX: 1\r\n\t2\r\nX: 3\r\nContent-Length: 2\r\n\r\nhi"
    expected = [
        ({"warc-type": "metadata", "x": "1 2, 3", "content-length": "2"}, b"hi")
    ]
    assert scan(pack(first) + pack(second)) == scan(pack(first + second)) == expected
    for malformed_record in (first[:-9], second[:-1], b"<html>"):
        with pytest.raises(ValueError):
            scan(pack(malformed_record))


def test_reads_only_committed_files_and_packs_small_files_into_partitions(tmp_path):
    def count_files_per_partition():
        reader = WarcReader({"path": str(tmp_path), "partitionBytes": "2500"})
        return [len(partition.value) for partition in reader.partitions()]

    writer = WarcWriter(
        {"path": str(tmp_path), "fileBytes": "500", "compression": "none"}
    )
    batch = pa.record_batch({"block": [bytes(1_000)] * 5})
    failed_attempt = writer.write(iter([batch]))
    retry_attempt = writer.write(iter([batch]))
    assert count_files_per_partition() == [0]
    writer.commit([retry_attempt])
    assert count_files_per_partition() == [2, 2, 1]
    writer.abort([failed_attempt, None])
    assert len(list(tmp_path.iterdir())) == 5


def test_report_includes_size_and_digest_for_every_page(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").collect()
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    ]
    assert sorted(
        row[:3] for row in archived_pages(spark, small_dir).collect()
    ) == sorted(expected)

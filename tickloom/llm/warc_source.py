"""The ``warc`` data source: web archives as a table, with predicate pushdown on header columns.

Paths can be local or URIs that Arrow supports (file, hdfs, s3, gs, abfs). The read options are
``payload`` (``false`` for headers only) and ``partitionBytes``; the write options are
``compression`` (``gzip`` or ``none``) and ``fileBytes``.
"""

import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import warc_format
from tickloom.llm.warc_format import Headers

# Maps column names to standard WARC headers. All other headers go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_SCHEMA = pa.schema(
    [
        *((column, pa.string()) for column in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("file", pa.string()),
    ]
)
_FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_BATCH_ROWS = 2_000
_BATCH_BYTES = 8 << 20


class WarcDataSource(source.DataSource):
    """One row per record. ``payload`` is the HTTP body, or the whole block for non-HTTP records.

    Rows to write contain the full ``block`` and, optionally, header columns and ``headers``. Only
    ``append`` mode is supported, so a write never deletes an existing archive.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self):
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode append")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    """Reads files without splitting them, since payload bytes can look like a record boundary."""

    def __init__(self, options):
        self.path = options["path"]
        self.with_payloads = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down header predicates and return the rest for Spark to evaluate."""
        self.filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Pack the archives, largest first, into partitions of about ``partitionBytes``."""
        filesystem, root = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in listing
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"")
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        def matches_filters(headers: Headers) -> bool:
            return all(
                _evaluate_predicate(predicate, headers) for predicate in self.filters
            )

        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 1 << 18
        ) as file:
            for headers, block in warc_format.scan_records(
                file, matches_filters, self.with_payloads
            ):
                payload = (
                    None
                    if block is None
                    else warc_format.extract_http_payload(headers, block)
                )
                row = {
                    key: headers.pop(name.lower(), None)
                    for key, name in HEADER_COLUMNS.items()
                }
                row["content_length"] = int(headers.pop("content-length"))
                yield row | {"headers": headers, "payload": payload, "file": path}


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes staged files that readers ignore, and commits only those from successful attempts."""

    def __init__(self, options):
        self.path = options["path"]
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.file_bytes = int(options.get("fileBytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        staged_paths = []
        records = (self._encode(row) for batch in iterator for row in _iter_rows(batch))
        for first_record in records:
            suffix = ".warc.gz" if self.compress else ".warc"
            staged_paths.append(f"{root}/crawl-{uuid.uuid4().hex}{suffix}.draft")
            with filesystem.open_output_stream(
                staged_paths[-1], None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem = _resolve_filesystem(self.path)[0]
        for staged_path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(staged_path, staged_path.removesuffix(".draft"))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem = _resolve_filesystem(self.path)[0]
        for staged_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(staged_path)

    def _encode(self, row: dict) -> bytes:
        standard_headers = (
            (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
        )
        all_headers = chain(standard_headers, row.get("headers") or ())
        headers = [(name, value) for name, value in all_headers if value is not None]
        return warc_format.encode_record(headers, row["block"] or b"", self.compress)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for offset in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        local_path = (
            "/" + path.removeprefix("file:").lstrip("/")
            if scheme
            else os.path.abspath(path)
        )
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri("s3" + path[3:] if scheme == "s3a" else path)


def _is_header_predicate(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        # NOT IN is not pushed down: with a null in the list, a non-matching IN is null, not false.
        return not isinstance(predicate.child, source.In) and _is_header_predicate(
            predicate.child
        )
    is_supported = type(predicate) in (
        *_FILTER_OPERATORS,
        source.IsNull,
        source.IsNotNull,
    )
    return is_supported and ".".join(predicate.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_predicate(predicate: source.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic; comparing a missing header gives None."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    header_name = HEADER_COLUMNS.get(predicate.attribute[0])
    value = (
        headers.get(header_name.lower())
        if header_name
        else int(headers["content-length"])
    )
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )

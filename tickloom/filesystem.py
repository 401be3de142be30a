"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so every path or URI that Spark accepts works here.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def require_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], output: str
) -> None:
    """Raise if ``output`` contains one of the ``inputs``, which an overwrite would destroy.

    Globs are expanded first. An output nested in an input is also rejected, as it may be part of
    that input.
    """
    target = as_uri(spark, output).rstrip("/") + "/"
    for path in inputs:
        fs, pattern = _resolve_hadoop_path(spark, path)
        matches = (status.getPath() for status in fs.globStatus(pattern) or ())
        for hadoop_path in (pattern, *matches):
            source = hadoop_path.toString().rstrip("/") + "/"
            if source.startswith(target) or target.startswith(source):
                raise ValueError(
                    f"the output {output} would replace the input {path} or a part"
                )


def require_readable_name(spark: SparkSession, output: str) -> None:
    """Raise if ``output`` has a name that Spark can write but would skip or fail to read."""
    name = _resolve_hadoop_path(spark, output)[1].getName()
    if name.startswith(("_", ".")) or ":" in name:
        raise ValueError(
            f"an output's name may not start with '_' or '.' or hold ':': {name}"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path``, or the working directory for a bare name."""
    return _resolve_hadoop_path(spark, path)[1].getParent().toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system (the ``file`` scheme)."""
    return _resolve_hadoop_path(spark, path)[1].toUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str, *, replace: bool) -> None:
    """Rename a file or folder. Unless ``replace`` is set, an existing target is an error."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    source_path = _resolve_hadoop_path(spark, source)[1]
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
    elif replace:
        # Only the FileContext API can overwrite a file on rename across all file systems.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(target_path.toUri(), fs.getConf())
        context.rename(source_path, target_path, options)
    else:
        raise FileExistsError(target)


def detach_checksum(spark: SparkSession, path: str) -> str:
    """Rename a local file to detach it from its checksum file, and return the resulting path.

    On a local disk, Hadoop otherwise moves a hidden ``.crc`` sidecar along with the file.
    """
    if not is_on_local_disk(spark, path):
        return path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.getRawFileSystem().rename(hadoop_path, hadoop_path.suffix(".plain"))
    return f"{path}.plain"


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small UTF-8 file atomically. Fail if it already exists, unless ``replace`` is set."""
    temp_path = f"{parent(spark, path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path, replace=replace)


@contextmanager
def temporary_folder(
    spark: SparkSession, inside: str, prefix: str, *, kept_on_failure: bool = False
) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``inside`` and delete it on exit."""
    fs, folder = _resolve_hadoop_path(spark, f"{inside}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(folder)
    skip_cleanup = kept_on_failure
    try:
        yield folder.toString()
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs.delete(folder, True)

"""Built-in reports over a data directory that contains one ``<table>.parquet`` per table.

A report is a function of ``(spark, data_dir)``. Reports that run a job write to a new directory
under ``spark.checkpoint.dir`` and return the written output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    hourly,
    ingest,
    models,
    quotes,
    series,
    streams,
    summaries,
    trading,
    upkeep,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        hourly,
        ingest,
        upkeep,
        summaries,
        series,
        quotes,
        trading,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

"""Build a training mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. All but the last preserve the input columns. See each stage's operator for how
it handles null, empty and very long texts, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.filesystem import exists
from tickloom.llm import (
    decontamination,
    line_alignment,
    mixing,
    near_duplicates,
    quality,
)
from tickloom.llm.columns import NON_SPACE
from tickloom.llm.queries import assign_round_robin_weights
from tickloom.scratch import materialize, workspace
from tickloom.sources.parquet import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, and drop documents left with no words.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    passthrough = F.struct("*").dropFields("text").alias("others")
    deduped_df = line_alignment.remove_common_blocks(
        docs.select("doc_id", "text", passthrough)
    )
    is_modified = F.col("n_removed_lines") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where(~is_modified | F.col("text").rlike(NON_SPACE))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its word count in ``taken``."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, assign_round_robin_weights(docs))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline via ``spark-submit``. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        if exists(spark, args.output_path):
            parser.error(f"{args.output_path} exists already")
        run(spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()

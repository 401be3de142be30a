"""URL filtering with explicit rules, falling back to gradient-boosted trees for unmatched URLs.

The model uses only lexical and suffix features, never the host's identity, so it generalizes from
the labelled URLs to hosts that are not on any list yet.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    ascii_lower,
    sample_by_hash,
    let,
    null_to_empty,
    pack_columns,
    total,
    unpack_columns,
)
from tickloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SUFFIX_KINDS = ("domain", "extension")
# Pseudo-count of labelled URLs used to smooth each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 20
_TRAINING_ROWS_PER_TASK = 25_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its suffix statistics. Falls back to ``block_rate`` if ``trees`` is None."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def train_url_model(
    labelled_urls: DataFrame,
    sample_urls: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

    Suffix statistics cover all distinct labelled URLs. The trees are fitted to a deterministic
    sample of about ``sample_urls`` of them.
    """
    examples = materialize(
        labelled_urls.select("url", F.col("blocked").cast("int")).dropna().distinct()
    )
    num_examples, block_rate = examples.agg(
        F.count("*"), F.zeroifnull(F.avg("blocked"))
    ).first()
    smoothed_rate = (F.sum("blocked") + _PRIOR_WEIGHT * block_rate) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    suffix_stats = materialize(
        examples.select(
            "blocked",
            F.posexplode(F.array(*_extract_suffixes("url"))).alias("kind", "suffix"),
        )
        .groupBy("kind", "suffix")
        .agg(
            smoothed_rate.alias("block_rate"),
            (F.count("*") / max(num_examples, 1)).alias("share"),
        )
    )
    sample = sample_by_hash(examples, sample_urls, "url", F.lit(seed))
    sample = materialize(
        _with_features(sample, suffix_stats, block_rate).select("features", "blocked")
    )
    if sample.select("blocked").distinct().count() < 2:
        return UrlModel(None, suffix_stats, block_rate)
    # A deterministic row order keeps the split candidates, and so the trees, reproducible.
    num_partitions = -(-min(num_examples, sample_urls) // _TRAINING_ROWS_PER_TASK)
    train_df = (
        sample.coalesce(1)
        if num_partitions == 1
        else sample.repartition(num_partitions, "features")
    )
    train_df = train_df.coalesce(num_partitions).sortWithinPartitions(
        "features", "blocked"
    )
    classifier = GBTClassifier(
        labelCol="blocked",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=seed,
    )
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    return UrlModel(gbt_model, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    The longest matching rule sets the verdict, with ties going to the first listed; ``rule`` holds
    its host and path. Otherwise a URL is blocked if its probability is at least ``threshold``.

    A null ``url``, or one without ``://``, has an empty host and path and is scored by the model.
    Long URLs are not truncated. Rows are classified independently, so duplicates get the same
    verdict and empty input gives empty output.
    """
    df = pack_columns(
        pages,
        url=null_to_empty("url"),
        host=extract_host("url"),
        path=extract_path("url"),
    )
    probability = F.lit(model.block_rate)
    if model.trees:
        df = _with_features(df, model.suffixes, model.block_rate)
        df = model.trees.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        probability = vector_to_array("probability")[1]

    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict}"
            )
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_decision = F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_decision)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    model_decision = F.array(
        F.lit(None), F.when(probability >= threshold, BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*map(match_rule, sorted_rules), model_decision)
    return unpack_columns(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=decision[0],
        verdict=decision[1],
        block_probability=probability,
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the feature columns derived from the URL string, keyed by name."""
    host = extract_host(url)
    path = extract_path(url)
    query = F.regexp_extract(url, _URL_PARTS_PATTERN, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": let(url, _entropy),
        "host_entropy": let(host, _entropy),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the characters, in bits."""

    def compute_entropy(characters: Column) -> Column:
        probabilities = F.transform(
            F.array_distinct(characters),
            lambda char: 1
            - F.size(F.array_remove(characters, char)) / F.size(characters),
        )
        return total(F.transform(probabilities, lambda p: -p * F.log2(p)), "double")

    return let(F.split(text, ""), compute_entropy)


def _extract_suffixes(url_col: str) -> tuple[Column, Column]:
    """Extract the top-level domain and the file extension; either may be empty."""
    return (
        F.regexp_extract(
            extract_host(url_col), r"\.([a-z][a-z0-9-]{1,23})\.?(:\d*)?$", 1
        ),
        F.regexp_extract(
            ascii_lower(extract_path(url_col)), r"\.([a-z][a-z0-9]{0,4})$", 1
        ),
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Add a ``features`` array for each ``url``. Unseen suffixes use the overall block rate."""
    features = list(lexical_features(F.col("url")).values())
    for index, (kind, suffix) in enumerate(
        zip(_SUFFIX_KINDS, _extract_suffixes("url"))
    ):
        kind_stats = suffix_stats.where(F.col("kind") == index).drop("kind")
        df = df.withColumn(kind, suffix).join(
            kind_stats.toDF(kind, f"{kind}_rate", f"{kind}_share"), kind, "left"
        )
        features += [
            F.coalesce(f"{kind}_rate", F.lit(block_rate)),
            F.zeroifnull(f"{kind}_share"),
        ]
    return df.withColumn(
        "features", F.array(*(feature.cast("double") for feature in features))
    )

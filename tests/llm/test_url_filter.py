"""Test URL rule precedence and the tree model's generalization to unseen hosts."""

import math
import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    lexical_features,
    train_url_model,
)

LABELLED_URL_SCHEMA = pa.schema([("url", pa.string()), ("blocked", pa.bool_())])
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def labelled_url(seed: int) -> tuple[str, bool]:
    """Generate a synthetic ``(url, blocked)`` pair. Every third seed produces a spam variant."""
    rng, (site, *path) = random.Random(seed), split_words(generate_text(seed, 4))
    random_token = "".join(
        rng.choices(string.ascii_lowercase + string.digits * 2, k=12)
    )
    benign_url = f"https://{site}.example/{'/'.join(path[: rng.randrange(4)])}"
    spam_urls = [
        f"https://{random_token}.example/{path[0]}",
        f"{benign_url}?a=1&b=2&c=3&id={random_token}",
        f"https://{site}.invalid/{path[0]}",
        f"{benign_url}.exe",
    ]
    if seed % 3:
        return benign_url + rng.choice(["", ".html", "?page=2"]), False
    return rng.choice(spam_urls), True


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_url, range(900)),
        labelled_url(0),
        (None, True),
        ("http://a/", None),
    ]
    return train_url_model(
        with_conflicting_columns(
            create_corpus_df(spark, rows, LABELLED_URL_SCHEMA), "features"
        ),
        sample_urls=600,
    )


def test_model_classifies_held_out_urls(spark, model):
    held_out_df = create_corpus_df(
        spark, map(labelled_url, range(1_000, 1_400)), LABELLED_URL_SCHEMA
    )
    is_correct = (F.col("verdict") == BLOCK) == F.col("blocked")
    assert (
        classify_urls(held_out_df, model).agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.97
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    long_path = "/en/" + "x" * 200_000
    cases = {
        "HTTP://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        f"https://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "https://É.example.com/EN/\n": ("É.example.com", "/EN/\n", "com/"),
        "https://example.com?to=http://example.com/en/": ("example.com", "", None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = create_corpus_df(
        spark, [(url,) for url in cases] * 2, LABELLED_URL_SCHEMA
    )
    classified_rows = classify_urls(
        with_conflicting_columns(pages_df, "host", "probability"), model, RULES
    ).collect()
    assert len(classified_rows) == 2 * len(cases) and len(set(classified_rows)) == len(
        cases
    )
    verdicts_by_rule = {rule.host + rule.path: rule.verdict for rule in RULES}
    for row in classified_rows:
        assert (row.host, row.path, row.rule) == cases[
            row.url
        ] and row.probability == "mine"
        model_verdict = BLOCK if row.block_probability >= 0.5 else ALLOW
        assert row.verdict == verdicts_by_rule.get(row.rule, model_verdict)


def test_lexical_features_match_expected_values(spark):
    features = lexical_features(F.lit("x://a-1.b/p/q/?k=%20&v#f&g"))
    values = (
        spark.range(1).select(*(v.alias(name) for name, v in features.items())).first()
    )
    assert values[:6] == (26, 5, 5, 2, 2, 1)
    assert (values.digit_ratio, values.parameters, values.escapes) == (3 / 26, 2, 1)
    assert values.host_entropy == pytest.approx(math.log2(5))


@pytest.mark.parametrize("rows, verdict", [([], ALLOW), ([("http://a/", True)], BLOCK)])
def test_verdict_is_constant_for_empty_or_single_class_training_data(
    spark, rows, verdict
):
    constant_model = train_url_model(create_corpus_df(spark, rows, LABELLED_URL_SCHEMA))
    assert (
        classify_urls(
            create_corpus_df(spark, [("http://b/",)], LABELLED_URL_SCHEMA),
            constant_model,
        )
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        classify_urls(
            create_corpus_df(spark, [], LABELLED_URL_SCHEMA), model, RULES
        ).collect()
        == []
    )

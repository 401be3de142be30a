"""Test secret pattern spans against Python's re module, and key vs. identifier classification."""

import hashlib
import random
import re
import string
from unittest import TestCase

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tickloom.llm.queries import secret_spans
from tickloom.llm.secret_scan import (
    samples_from_corpus,
    scan_secrets,
    train_randomness_model,
)
from tickloom.sources.parquet import read_table

# All keys and passwords in this file are fake test values.
UNLABELLED_KEY = "q7Zk2XvB9mWp4LtR8yNc3JdF6hGs"
TEXTS = [
    None,
    "",
    "é😀 TOKEN = \"0123456789abcdef0123\" and Api_Key:'aaaaaaaaaaaa'",
    "token=secret = aaaaaaaaaaaaaaa passwd:short",
    "xAKIAAAAAAAAAAAAAAA AKIAAAAAAAAAAAAAA 0123456789abcde 0123456789abcdefg",
    "to\u212aen=aaaaaaaaaaaaaaa secret\t=aaaaaaaaaaaaaaa",
    "😀 deadbeefdeadbeef " * 3_000,
]
SAMPLE_SCHEMA = pa.schema([("token", pa.string()), ("is_random", pa.bool_())])


def find_regex_spans(text: str | None) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_docs_from_texts(
        spark, [None, "", *(generate_text(seed, 80) for seed in range(200))]
    )
    return train_randomness_model(samples_from_corpus(corpus_df))


def test_pattern_spans_use_code_point_offsets_and_leftmost_match(spark, model):
    for row in scan_secrets(create_docs_from_texts(spark, TEXTS), model).collect():
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == find_regex_spans(row.text)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    text = 'é😀 Token = "0123456789abcdef" password=elevenchars'
    create_docs_from_texts(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:3:28,hex:12:28"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert secret_spans(spark, str(tmp_path)).first()[1:6] == (
        1,
        0,
        1,
        digest,
        serialized_spans,
    )


def test_model_detects_keys_missed_by_patterns_without_duplicate_spans(spark, model):
    rows = [
        (None, f"a bemina_dersto_kolu_ravenal {UNLABELLED_KEY} token={UNLABELLED_KEY}")
    ] * 2
    scanned_rows = scan_secrets(
        with_conflicting_columns(create_corpus_df(spark, rows), "secrets"), model
    ).collect()
    expected = [("random", 29, 57), ("assign", 58, 92)]
    assert [(list(map(tuple, row.secrets)), row.row) for row in scanned_rows] == [
        (expected, "mine")
    ] * 2


def test_model_classifies_held_out_keys_and_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = string.ascii_letters + string.digits, string.ascii_uppercase + "234567"
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 150]
    phrases = [generate_text(1_000 + seed, 5) for seed in range(150)]
    identifiers = [p.replace(" ", "_") for p in phrases] + [
        p.title().replace(" ", "") for p in phrases
    ]
    samples_df = create_corpus_df(
        spark, [(token, token in keys) for token in keys + identifiers], SAMPLE_SCHEMA
    )
    is_correct = (model.score(F.col("token")) >= 10) == F.col("is_random")
    assert samples_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


def test_false_positive_rate_is_low_on_out_of_domain_identifiers(spark, medium_dir):
    model = train_randomness_model(
        samples_from_corpus(read_table(spark, medium_dir, "documents"))
    )
    identifiers = [
        (name,)
        for namespace in (F, DataFrame, TestCase)
        for name in dir(namespace)
        if len(name) > 15
    ]
    flagged_df = create_corpus_df(spark, identifiers, SAMPLE_SCHEMA).where(
        model.score(F.col("token")) >= 10
    )
    assert flagged_df.count() < 0.05 * len(identifiers)


@pytest.mark.parametrize("rows", [[], [("abc", True), (None, False), ("abc", None)]])
def test_scan_uses_only_patterns_when_training_data_lacks_a_class(spark, rows):
    degenerate_model = train_randomness_model(
        create_corpus_df(spark, rows, SAMPLE_SCHEMA)
    )
    assert (
        scan_secrets(create_docs_from_texts(spark, [UNLABELLED_KEY]), degenerate_model)
        .first()
        .secrets
        == []
    )


def test_empty_input_returns_no_rows(spark, model):
    assert samples_from_corpus(create_corpus_df(spark, [])).collect() == []
    assert scan_secrets(create_corpus_df(spark, []), model).collect() == []


def test_report_hashes_pattern_spans_without_python_udfs_or_shuffles(
    spark, small_dir, capsys
):
    report_df = secret_spans(spark, small_dir)
    report_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    rows_by_id = collect_by_id(report_df)
    for doc in read_table(spark, small_dir, "documents").collect():
        spans = find_regex_spans(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert rows_by_id[doc.doc_id][1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

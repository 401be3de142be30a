"""Test the distributed suffix tree model against an in-memory reference and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    split_lowercase_words,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.usage import shuffled_bytes
from tickloom.llm import suffix_tree_lm
from tickloom.llm.queries import language_model_scores
from tickloom.llm.suffix_tree_lm import score_documents, train_suffix_tree

PHRASES = ["Red fox runs far", "old fox runs home", "red hen sits", "old hen Éats corn"]


def story(seed: int, phrases: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*PHRASES, generate_text(rng.random(), 2)]) for _ in range(phrases)
    )


TRAINING_TEXTS = [None, "", *map(story, range(150)), story(0), story(150, 3_000)]


def marked(text: str | None) -> tuple:
    return ("<start>", *split_lowercase_words(text), "<end>")


class ReferenceSuffixTree:
    """In-memory reference implementation built from exhaustive n-gram counts."""

    def __init__(self, texts, min_probability):
        self.counts = Counter(
            tokens[i : i + n]
            for tokens in map(marked, texts)
            for n in range(1, 5)
            for i in range(len(tokens) - n + 1)
        )
        counts = self.counts
        counts[()] = sum(len(marked(text)) - 1 for text in texts)
        self.mass = counts[()] + 0.5 * sum(len(ngram) == 1 for ngram in counts)
        self.following = defaultdict(list)
        for ngram, count in counts.items():
            if len(ngram) > 1 and count >= max(3, min_probability * counts[()]):
                self.following[ngram[:-1]].append(ngram[-1])
        divergent_contexts = filter(self.diverges, self.following)
        self.states = {
            context[i:] for context in divergent_contexts for i in range(len(context))
        }

    def diverges(self, context):
        context_probs, parent_probs = (
            [
                self.counts[*state, word] / self.counts[state]
                for word in self.following[context]
            ]
            for state in (context, context[1:])
        )
        pairs = [
            *zip(context_probs, parent_probs),
            (1 - sum(context_probs), 1 - sum(parent_probs)),
        ]
        divergence = sum(p * math.log(p / q) for p, q in pairs if p > 1e-12)
        return (
            self.counts[context] * divergence
            > len(context_probs) * math.log(self.counts[()] + 1) / 2
        )

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 0.5) / self.mass
        if context not in self.states:
            return self.probability(context[1:], word)
        next_words = self.following[context]
        if word in next_words:
            return (self.counts[*context, word] - 0.75) / self.counts[context]
        context_and_parent = context, context[1:]
        backoff_mass, parent_mass = (
            1 - sum(self.probability(state, w) for w in next_words)
            for state in context_and_parent
        )
        return backoff_mass / parent_mass * self.probability(context[1:], word)

    def score(self, text, depth):
        tokens = marked(text)
        return sum(
            math.log10(self.probability(tokens[max(i - depth, 0) : i], tokens[i]))
            for i in range(1, len(tokens))
        )


@pytest.mark.parametrize("min_probability", [5e-6, 2e-3])
def test_scores_match_reference_implementation(spark, min_probability):
    reference = ReferenceSuffixTree(TRAINING_TEXTS, min_probability)
    model = train_suffix_tree(
        create_docs_from_texts(spark, TRAINING_TEXTS), min_probability=min_probability
    )
    assert model.n_tokens == reference.counts[()]
    depth_counts = Counter(row.depth for row in model.states.collect())
    assert depth_counts == Counter(map(len, reference.states)) and depth_counts[3]

    texts = [None, "", "never seen", "éats Éats", story(3), story(500), story(501, 400)]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[2])]
    scored_rows = score_documents(
        with_conflicting_columns(create_corpus_df(spark, rows), "gram", "score"), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        tokens = marked(text)[1:]
        assert row[1:3] == (
            len(tokens),
            sum((token,) in reference.counts for token in tokens),
        )
        assert row[3:5] == pytest.approx(
            (reference.score(text, 0), reference.score(text, 3))
        )


@pytest.mark.parametrize("options", [{}, {"head_share": 2.0}])
def test_large_corpus_retains_rare_states_regardless_of_broadcast_threshold(
    spark, options
):
    training_texts = [
        *TRAINING_TEXTS,
        *["blue owl hunts mice"] * 3,
        *["tick tock " * 5_000] * 100,
    ]
    reference = ReferenceSuffixTree(training_texts, 0)
    model = train_suffix_tree(create_docs_from_texts(spark, training_texts), **options)
    assert ("owl",) in reference.states
    assert Counter(row.depth for row in model.states.collect()) == Counter(
        map(len, reference.states)
    )
    assert model.transitions.count() == sum(
        len(reference.following[state]) for state in reference.states
    )
    assert model.states.where("NOT frequent").count() > 0

    texts = [
        None,
        "blue owl hunts mice",
        "blue owl sits",
        "tick tock",
        story(3),
        story(501, 400),
    ]
    scored_rows = score_documents(
        create_corpus_df(spark, [*enumerate(texts), (1, texts[1])]), model
    ).collect()
    assert len(scored_rows) == len(texts) + 1
    for row in scored_rows:
        text = texts[row.doc_id]
        assert row.n_known == sum(
            reference.counts[token,] > 0 for token in marked(text)[1:]
        )
        assert row[3:5] == pytest.approx(
            (reference.score(text, 0), reference.score(text, 3))
        )


def test_batched_scoring_preserves_scores_and_limits_shuffle_size(spark, monkeypatch):
    texts = [generate_text(seed, 300) for seed in range(400)]
    docs_df = create_corpus_df(spark, [*enumerate(texts), (0, texts[0]), (None, None)])
    model = train_suffix_tree(docs_df, max_depth=1, head_share=2.0)
    monkeypatch.setattr(suffix_tree_lm, "_SHARE_BYTES", 1 << 16, raising=False)
    monkeypatch.setattr(suffix_tree_lm, "_BUCKET_WEIGHTS", 1 << 12, raising=False)
    with shuffled_bytes(spark) as bytes_per_stage:
        scored_rows = score_documents(docs_df, model).collect()

    assert max(bytes_per_stage) < sum(map(len, texts))
    reference = ReferenceSuffixTree([*texts, texts[0], None], 0)
    reference.states = set(
        filter(
            reference.diverges,
            (context for context in reference.following if len(context) == 1),
        )
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        [*range(len(texts)), 0, None]
    )
    for row in scored_rows:
        text = None if row.doc_id is None else texts[row.doc_id]
        assert row.n_known == row.n_tokens == len(marked(text)) - 1
        assert row[3:5] == pytest.approx(
            (reference.score(text, 0), reference.score(text, 1))
        )


def test_state_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(TRAINING_TEXTS, 5e-6)
    vocabulary = {ngram[0] for ngram in reference.counts if len(ngram) == 1} - {
        "<start>"
    }
    for state in sorted(reference.states)[::5]:
        assert sum(
            reference.probability(state, w) for w in [*vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_empty_model_returns_zero_scores_and_no_known_tokens(spark):
    model = train_suffix_tree(create_corpus_df(spark, []))
    assert score_documents(create_corpus_df(spark, []), model).collect() == []
    assert score_documents(create_docs_from_texts(spark, ["a b"]), model).first()[
        1:5
    ] == (3, 0, 0.0, 0.0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)

"""Secret scanning: patterns for known shapes, and Markov models for keys of any other shape.

One first-order character model is trained on random strings and one on ordinary identifiers. A
long token is a secret if the first explains it much better than the second. Training and scanning
use built-in expressions only, and scanning shuffles nothing.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    sample_by_hash,
    indices,
    let,
    null_to_empty,
    pack_columns,
    total,
    unpack_columns,
)

# Spans that start together are listed in this order. The last kind is the models'.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = r"[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"

# A character's state is its place here, from 1. State 0 is the start, and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1
_EXCERPT_CHARS = 240


@dataclass(frozen=True)
class RandomnessModel:
    """For each transition between states, log2 of its random over its ordinary probability."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of ``token`` in bits; positive if it looks random.

        Both chains restart every 4,096 characters, so an encoded file is never split up at once.
        """
        table = F.split(F.lit(" ".join(map(repr, self.log_ratios))), " ").cast(
            "array<double>"
        )

        def bits(part: Column) -> Column:
            return total(
                F.transform(_transition_indices(part), lambda step: F.get(table, step)),
                "double",
            )

        parts = F.regexp_extract_all(token, F.lit("(?s).{1,4096}+"), 0)
        return total(F.transform(parts, bits), "double")


def train_randomness_model(samples: DataFrame, backoff: float = 0.3) -> RandomnessModel:
    """Fit both models to the ``token`` strings of ``samples``, labelled by ``is_random``.

    The share ``backoff`` of every prediction ignores the state, so that one unusual pair of letters
    does not condemn a name. Only the transition counts, 2 x 67 x 67 at most, are collected. Rows
    with a null are ignored. Unless both labels occur, every token scores 0.
    """
    steps = samples.select(
        F.col("is_random").cast("boolean"),
        F.explode(_transition_indices(F.col("token"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, step, count in (
        steps.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][step] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _NUM_STATES**2)
    random, ordinary = (
        _transition_probabilities(own, backoff) for own in counts.values()
    )
    return RandomnessModel(tuple(math.log2(p / q) for p, q in zip(random, ordinary)))


def _transition_probabilities(counts: Counter, backoff: float) -> list[float]:
    """Each transition's probability, with half a count added to every one."""

    def shares(numbers: list[float]) -> list[float]:
        return [number / sum(numbers) for number in numbers]

    states = range(_NUM_STATES)
    rows = [
        [counts[state * _NUM_STATES + to] + 0.5 for to in states] for state in states
    ]
    overall = shares(list(map(sum, zip(*rows))))
    return [
        (1 - backoff) * p + backoff * q
        for row in rows
        for p, q in zip(shares(row), overall)
    ]


def samples_from_corpus(docs: DataFrame, sample_docs: int = 4_000) -> DataFrame:
    """Labelled tokens for a corpus that has none, from excerpts of about ``sample_docs`` texts.

    Ordinary identifiers are the corpus's own words, joined in the usual naming styles. Random
    strings are digests, spelt in the usual key alphabets. So neither needs labelling by hand.
    """
    text = null_to_empty("text")
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))) + 1
    )
    excerpts = (
        sample_by_hash(docs, sample_docs, "doc_id", "text")
        .select(F.substring(text, start, F.lit(_EXCERPT_CHARS)).alias("excerpt"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "excerpt")
        .distinct()
    )
    phrases = F.regexp_extract_all("excerpt", F.lit(r"(?U)\b[a-z]+ [a-z]+ [a-z]+\b"), 0)
    phrase = F.col("phrase")
    styles = F.create_map(
        F.lit(False),
        _identifier_variants(phrase),
        F.lit(True),
        _digest_variants(phrase),
    )
    return (
        excerpts.select(F.explode(phrases).alias("phrase"))
        .select(F.explode(styles).alias("is_random", "tokens"))
        .select(F.explode("tokens").alias("token"), "is_random")
    )


def _identifier_variants(phrase: Column) -> Column:
    def joined(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    small_number = F.concat_ws(
        " ", phrase, F.pmod(F.hash(phrase), F.lit(33)).cast("string")
    )
    year = F.concat_ws(
        " ", (1990 + F.pmod(F.hash(phrase), F.lit(40))).cast("string"), phrase
    )
    return F.array(
        *(joined(phrase, separator) for separator in ("", "_", "-", "/")),
        joined(F.initcap(phrase), ""),
        joined(F.initcap(small_number), ""),
        joined(F.initcap(phrase), "_"),
        joined(F.initcap(phrase), "-"),
        joined(F.upper(phrase), "_"),
        joined(small_number, "_"),
        joined(year, "-"),
        joined(year, "/"),
    )


def _digest_variants(phrase: Column) -> Column:
    hexadecimal = F.md5(phrase)
    base64 = F.substring(F.base64(F.unhex(F.sha2(phrase, 256))), 1, 40)
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 10.0
) -> DataFrame:
    """Add ``secrets`` to every row: its spans as (kind, start, end), by start and then kind.

    Positions count code points from 0, and the end is excluded. An ``assign`` span runs from the
    name through its value. A ``random`` span is a token of 16 or more characters that scores at
    least ``min_bits``, unless a pattern found just that value. Different kinds may overlap.

    Null and empty texts have no spans, long texts are scanned whole, and every row is scanned on
    its own, so repeated rows agree and an empty table gives an empty result.
    """

    def spans(text: Column) -> Column:
        known = F.concat(
            _find_match_spans(
                text,
                "assign",
                ASSIGNMENT_PATTERN,
                2,
                lambda v: F.length(v) >= MIN_ASSIGNED_CHARS,
            ),
            _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        )
        random = _find_match_spans(
            text,
            "random",
            LONG_TOKEN_PATTERN,
            0,
            lambda token: model.score(token) >= min_bits,
        )
        return let(F.sort_array(F.concat(known, random)), _drop_redundant_spans)

    return unpack_columns(
        pack_columns(docs), secrets=let(null_to_empty("row.text"), spans)
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, group: int = 0, accept=F.isnotnull
) -> Column:
    """Locate the matches with an accepted value of ``group``, which must end where they do.

    The text is an alternation of gaps and matches, so positions are running sums of their lengths.
    """

    def span(match: Column, end: Column) -> Column:
        def if_accepted(value: Column) -> Column:
            fields = (end - F.length(match)).alias("start"), F.lit(
                SECRET_KINDS.index(kind)
            ).alias("rank")
            value_start = (end - F.length(value)).alias("value_start")
            return F.when(
                accept(value), F.struct(*fields, value_start, end.alias("end"))
            )

        return let(F.regexp_extract(match, pattern, group), if_accepted)

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        located = F.array_compact(F.zip_with(matches, let(steps, _prefix_sums), span))
        return F.when(F.size(matches) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling, since appending sum after sum would copy the array each time."""

    def add_earlier(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda own, at: own + F.zeroifnull(F.get(sums, at - reach))
        )

    return F.aggregate(indices(F.length(F.bin(F.size(numbers)))), numbers, add_earlier)


def _drop_redundant_spans(ordered: Column) -> Column:
    """Name the kinds, and drop a random span that only repeats the value of one just before it."""

    def is_new(span: Column, index: Column) -> Column:
        earlier = F.array(
            *(F.get(ordered, index - back) for back in range(1, len(SECRET_KINDS)))
        )
        value = span.dropFields("start", "rank")
        same = F.exists(
            earlier, lambda other: other.dropFields("start", "rank") == value
        )
        return (span["rank"] != SECRET_KINDS.index("random")) | ~same.eqNullSafe(True)

    def named(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span["rank"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return F.transform(F.filter(ordered, is_new), named)


def _transition_indices(token: Column) -> Column:
    """Number each character's transition from the state before it."""

    def steps(states: Column) -> Column:
        return F.transform(
            states, lambda to, i: F.zeroifnull(F.get(states, i - 1)) * _NUM_STATES + to
        )

    characters = F.regexp_extract_all(token, F.lit("[^=]"), 0)
    return let(
        F.transform(characters, lambda one: F.instr(F.lit(ALPHABET), one)), steps
    )

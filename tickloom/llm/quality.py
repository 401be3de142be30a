"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a document: its characters by class, and its words by which of the
language's commonest words they are. Each is compared with the language's own by Jensen-Shannon
distance. Shouting, symbol spam, tables and keyword lists all stand out in one of them, without a
rule for each. Everything is a built-in expression, and documents are never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    NON_SPACE,
    SPACE,
    let,
    null_to_empty,
    pack_columns,
    total,
    unpack_columns,
    tokenize_words,
)
from tickloom.scratch import materialize, staged

# Lower-case or caseless letters, white space, capitals, digits and the punctuation of prose.
# Whatever is left forms a last class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    SPACE,
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，]""",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet. Distances are in base 2, from 0 (equal) to 1 (disjoint).

    A histogram decides only if the document has ``min_histogram_chars`` characters, or
    ``min_histogram_words`` words, and its language has ``min_reference_words`` words.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    max_class_distance: float = 0.3
    max_word_distance: float = 0.3
    min_histogram_chars: int = 80
    min_histogram_words: int = 40
    min_reference_words: int = 1_000


def build_language_references(docs: DataFrame, common_words: int = 16) -> DataFrame:
    """Sum up all of ``docs``, the corpus itself or trusted text, in one row per ``lang``.

    The row has the number of ``reference_words``, the ``common_words`` (ties in code point order)
    and their ``word_counts``, with a last count for all other words. Its ``class_counts`` are each
    class's median per thousand characters, which a minority of junk does not move. A null ``lang``
    is a language of its own, and one without words has no row.
    """
    texts = docs.select("lang", null_to_empty("text").alias("text"))
    words = texts.select("lang", F.explode(tokenize_words("text")).alias("word"))
    with staged(docs.sparkSession, words.groupBy("lang", "word").count()) as counts:
        return materialize(_aggregate_references(texts, counts, common_words))


def _aggregate_references(
    texts: DataFrame, counts: DataFrame, common_words: int
) -> DataFrame:
    ranking = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    common = (
        counts.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= common_words)
        .select("lang", F.struct("rank", "word", "count").alias("common"))
    )
    text = F.col("text")
    shares = let(
        let(_strip_common_chars(text), lambda rest: _char_class_counts(text, rest)),
        _normalize_counts,
    )
    # Whole thousandths keep the exact median's state to 1,001 counters.
    thousandths = F.transform(shares, lambda share: F.round(1000 * share).cast("int"))
    classes = texts.where(text != "").select(
        "lang", F.explode(F.array(thousandths)).alias("sizes")
    )
    medians = (
        F.median(F.col("sizes")[index]) for index in range(len(CHARACTER_CLASSES) + 1)
    )
    pooled = (
        counts.select("lang", "count")
        .unionByName(common, allowMissingColumns=True)
        .unionByName(classes, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.sum("count").alias("reference_words"),
            F.array(*medians).alias("class_counts"),
            F.sort_array(F.collect_list("common")).alias("common"),
        )
    )
    return pooled.where(F.col("reference_words") > 0).select(
        "lang",
        "reference_words",
        "class_counts",
        F.col("common.word").alias("common_words"),
        _append_remainder(F.col("common.count"), F.col("reference_words")).alias(
            "word_counts"
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add measures and a verdict to every row, given :func:`language_references`.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and ``SYMBOL``.
    - ``n_dup_lines`` counts lines with a word that equal an earlier line.
    - ``n_repeat_words`` counts words inside eight-word windows that occur more than once.
    - ``base_failed`` is set for too few words, or too many repeated ones.
    - ``class_distance`` and ``word_distance`` are the distances from the language, less what
      chance explains at this length. They are null where a length guard applies or the language
      has no reference.
    - ``kept`` is set unless the base failed or a distance is over its limit.

    Null and empty texts have zero counts and fail the base. Long texts are measured whole.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    references = references.select("lang", F.struct("*").alias("reference"))
    rows = pack_columns(docs).join(
        references, F.col("row.lang").eqNullSafe(F.col("lang")), "left"
    )
    text = null_to_empty("row.text")
    by_word = let(tokenize_words(text), _word_metrics)
    by_character = let(
        _strip_common_chars(text), lambda rest: _character_metrics(text, rest)
    )
    # Generated columns are computed once, however many filters and results refer to them.
    rows = rows.select("*", F.inline(F.array(by_word))).select(
        "*", F.inline(F.array(by_character))
    )
    characters = total(F.col("class_counts"))
    spaces = F.col("class_counts")[CHARACTER_CLASSES.index(SPACE)]
    rows = rows.withColumn("word_chars", characters - spaces)

    words = F.col("n_words")
    supported = F.col("reference.reference_words") >= limits.min_reference_words
    class_distance = F.when(
        supported & (characters >= max(limits.min_histogram_chars, 1)),
        _bias_corrected_js_distance(
            F.col("class_counts"), F.col("reference.class_counts")
        ),
    )
    word_distance = F.when(
        supported & (words >= max(limits.min_histogram_words, 1)),
        _bias_corrected_js_distance(
            F.col("word_counts"), F.col("reference.word_counts")
        ),
    )
    base_failed = (words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * words
    )
    too_far = (class_distance > limits.max_class_distance) | (
        word_distance > limits.max_word_distance
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return unpack_columns(
        rows,
        **{name: F.col(name) for name in counts},
        base_failed=base_failed,
        kept=~base_failed & ~too_far.eqNullSafe(True),
        class_distance=class_distance,
        word_distance=word_distance,
    )


def drop_low_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """The rows, unchanged, that :func:`judge_quality` keeps with the corpus as reference."""
    rows = docs.select("lang", "text", F.struct("*").alias("original"))
    judged = evaluate_quality(rows, build_language_references(docs), limits)
    return judged.where("kept").select("original.*")


def _word_metrics(words: Column) -> Column:
    n_words = F.size(words).cast("bigint")
    common = F.col("reference.common_words")

    def tally(short: Column) -> Column:
        counts = F.transform(
            common, lambda w: F.size(short) - F.size(F.array_remove(short, w))
        )
        return let(counts, lambda counts: _append_remainder(counts, n_words))

    longest = F.array_max(F.transform(common, lambda word: F.octet_length(word)))
    short = let(
        longest, lambda limit: F.filter(words, lambda w: F.octet_length(w) <= limit)
    )
    return F.struct(
        n_words.alias("n_words"),
        _count_repeated_words(words).alias("n_repeat_words"),
        let(short, tally).alias("word_counts"),
    )


def _character_metrics(text: Column, rest: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return F.struct(
        F.regexp_count(rest, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        let(lines, _count_duplicates).cast("bigint").alias("n_dup_lines"),
        _char_class_counts(text, rest).alias("class_counts"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _append_remainder(counts: Column, whole: Column) -> Column:
    return F.concat(counts, F.array(whole - total(counts)))


def _normalize_counts(counts: Column) -> Column:
    size = total(counts, "double")
    return let(
        size, lambda size: F.transform(counts, lambda count: F.try_divide(count, size))
    )


def _strip_common_chars(text: Column) -> Column:
    """What is left without blanks and a to z: usually little, so further patterns are cheap."""
    return F.regexp_replace(text, "[a-z ]+", "")


def _char_class_counts(text: Column, rest: Column) -> Column:
    """The characters in each class, given the ``rest`` of ``text`` without its bulk."""
    unspaced = F.length(F.replace(text, F.lit(" "), F.lit("")))
    bulk = let(
        unspaced, lambda size: F.array(size - F.length(rest), F.length(text) - size)
    )
    return F.zip_with(
        _strip_char_classes(rest), bulk, lambda few, many: few + F.zeroifnull(many)
    )


def _strip_char_classes(
    text: Column, classes: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """How much shorter ``text`` gets as one class after another is removed, and what is left."""
    size = F.length(text).cast("bigint")
    if not classes:
        return F.array(size)
    return let(
        F.regexp_replace(text, f"{classes[0]}+", ""),
        lambda rest: F.concat(
            F.array(size - F.length(rest)), _strip_char_classes(rest, classes[1:])
        ),
    )


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each window by overlaying its words' hashes, each one bit further; null past the end."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = width // 2

    def doubled(hashes: Column) -> Column:
        halves = hashes, F.slice(hashes, half + 1, F.size(hashes))
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, half).bitwiseXOR(right)
        )

    return let(_window_hashes(words, half), doubled)


def _count_repeated_words(words: Column) -> Column:
    """Count the words that lie in a window that occurs twice or more."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            neighbours = (F.get(ordered, index + step)["window"] for step in (-1, 1))
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, new_words))

    def count(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda w, at: F.struct(w.alias("window"), at.alias("start"))
        )
        repeated = let(let(F.sort_array(entries), repeated_starts), covered)
        return F.when(_count_duplicates(windows) > 0, repeated).otherwise(0)

    whole = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    return let(F.slice(_window_hashes(words), 1, whole), count)


def _bias_corrected_js_distance(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, corrected for the size of the first.

    A sample of n from k bins diverges from its own source by (k - 1) / (8 n ln 2) on average.
    """

    def term(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(reference),
        lambda p, q: term(p, q) + term(q, p),
    )
    chance = (F.size(counts) - 1) / (8 * math.log(2) * total(counts))
    return F.sqrt(F.greatest(total(terms, "double") / 2 - chance, F.lit(0.0)))

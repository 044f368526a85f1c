"""Quality rules: word statistics, and how far a text's make-up is from written language.

Two histograms of a text are compared with references by Jensen-Shannon distance
(0: alike, 1: nothing in common): the shares of character classes, and the
shares of a language's most common words.  The nearest language counts.  Short
texts have noisy histograms, so each comparison starts at a minimum length.

Everything is made of built-in functions on one row at a time; nothing shuffles.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.llm.frames import empty_if_null

WHITE = r"[\x20\x09-\x0D]"
NOT_WHITE = r"[^\x20\x09-\x0D]"

# Shares of characters in running text: lower-case and other letters, capitals,
# digits, white space, sentence punctuation, and the signs that n_symbols counts.
CHARACTER_CLASSES = [0.775, 0.03, 0.005, 0.16, 0.027, 0.003]

# Shares of the most common words among all words of running text.
COMMON_WORDS = {
    "en": {"the": 0.061, "of": 0.036, "and": 0.026, "to": 0.020, "a": 0.016, "in": 0.014, "is": 0.012, "that": 0.010,
           "it": 0.0095, "for": 0.0085, "was": 0.0078, "on": 0.007, "with": 0.0066, "as": 0.006, "be": 0.0055, "by": 0.0055},
    "de": {"der": 0.061, "die": 0.035, "und": 0.026, "in": 0.0195, "den": 0.016, "von": 0.0135, "zu": 0.0115, "das": 0.0104,
           "mit": 0.009, "sich": 0.0083, "des": 0.0075, "auf": 0.007, "für": 0.007, "ist": 0.006, "im": 0.006, "nicht": 0.0055},
    "fr": {"de": 0.062, "la": 0.036, "le": 0.0255, "et": 0.020, "les": 0.016, "des": 0.0132, "en": 0.0125, "un": 0.0104,
           "du": 0.0092, "une": 0.0079, "que": 0.0077, "est": 0.007, "pour": 0.0066, "par": 0.0057, "qui": 0.0057, "dans": 0.0055},
    "es": {"de": 0.061, "la": 0.036, "que": 0.0252, "el": 0.0192, "en": 0.016, "y": 0.0133, "los": 0.0112, "se": 0.010,
           "del": 0.0095, "las": 0.009, "un": 0.0079, "por": 0.007, "con": 0.0067, "no": 0.0062, "su": 0.0055, "una": 0.0056},
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CLASS_MIN_CHARS = 200
CLASS_MAX_DISTANCE = 0.22
WORDS_MIN_WORDS = 100
WORDS_MAX_DISTANCE = 0.3


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.array_remove(F.split(text, WHITE + "+"), "")


def _from(items: Column, first: int) -> Column:
    return F.slice(items, first, F.greatest(F.size(items) - (first - 1), F.lit(0)))


def repeated_window_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add the number of words inside three-word windows that occur at least twice in ``words``.

    A window's hash and its position share one long, the position in as many low
    bits as the text needs.  Sorted, equal windows are neighbours, so the cost
    grows as n log n even if all words repeat.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def join(a: Column, b: Column) -> Column:
        return F.shiftleft(a, 1).bitwiseXOR(b)

    windows = F.zip_with(F.zip_with(hashes, _from(hashes, 2), join), _from(hashes, 3), join)
    low, keys = F.col("_low"), F.col("_keys")
    found = F.col("_windows")
    packed = F.transform(found, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    # Neighbours that differ in position bits only are one window at two places.
    again = F.filter(
        F.zip_with(keys, _from(keys, 2), lambda a, b: F.when(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(low)) == 0, F.array(a, b))),
        lambda pair: pair.isNotNull(),
    )
    covered = F.transform(F.array_distinct(F.flatten(again)), lambda k: F.sequence(k.bitwiseAND(low), k.bitwiseAND(low) + 2))
    return (
        df.withColumn("_low", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1)
        .withColumn("_windows", F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))
        .withColumn("_keys", F.when(F.size(F.array_distinct(found)) < F.size(found), F.sort_array(packed)).otherwise(F.slice(found, 1, 0)))
        .withColumn(name, F.size(F.array_distinct(F.flatten(covered))).cast("long"))
        .drop("_low", "_windows", "_keys")
    )


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance with base-2 logarithms between two lists of shares."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def character_counts(text: Column, white: Column, signs: Column) -> Column:
    """Characters of each class but the first, lower-case and other letters."""
    capitals, digits = F.regexp_count(text, F.lit(r"\p{Lu}")), F.regexp_count(text, F.lit("[0-9]"))
    points = F.regexp_count(text, F.lit(r"""[.,;:!?'"()\-]"""))
    return F.array(capitals, digits, white, points, signs)


def _class_distance(counts: Column, total: Column) -> Column:
    shares = F.transform(counts, lambda c: c / total)
    letters = F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda sum_, x: sum_ + x)
    return divergence(F.concat(F.array(letters), shares), F.array(*map(F.lit, CHARACTER_CLASSES)))


def _marks() -> dict[str, str]:
    """A one-character mark for each common word of any language."""
    words = sorted({w for reference in COMMON_WORDS.values() for w in reference})
    return dict(zip(words, string.ascii_letters + string.digits, strict=False))


def common_word_marks(words: Column) -> Column:
    """The marks of a text's common words, in order, as one short string."""
    marks = _marks()
    known = F.array(*map(F.lit, marks))
    hits = F.filter(words, lambda w: w.isin(list(marks)))
    return F.array_join(F.transform(hits, lambda w: F.get(F.array(*map(F.lit, marks.values())), (F.array_position(known, w) - 1).cast("int"))), "")


def _word_distance(hits: Column, size: Column, reference: dict[str, float]) -> Column:
    marks = F.array(*(F.lit(_marks()[w]) for w in reference))
    shares = F.transform(marks, lambda m: (F.octet_length(hits) - F.octet_length(F.replace(hits, m, F.lit("")))) / size)
    rest = F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda total, x: total + x)
    known = list(reference.values())
    return divergence(F.concat(shares, F.array(rest)), F.array(*map(F.lit, [*known, 1 - sum(known)])))


def judge_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word statistics, the two distances, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 50 words, or more than half of them in three-word
    windows that repeat.  ``kept``: not failed, and neither distance above its
    limit.  A null text is an empty one and fails.  A distance is null where the
    text is too short for it, and then rejects nothing.  Columns of ``df`` with
    the names of results are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    names = [c for c in df.columns if c.lower() not in added]
    body, words, size, hits = (F.col(c) for c in ("_body", "_words", "n_words", "_hits"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.rlike(x, F.lit(NOT_WHITE)))
    measured = (
        df.select(*(df[c] for c in names), empty_if_null(text).alias("_body"))
        .withColumn("_words", words_of(body))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(body, WHITE + "+", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hits", common_word_marks(words))
    )
    measured = repeated_window_words(measured, "_words", "n_repeat_words")
    nearest = F.least(*(_word_distance(hits, size, reference) for reference in COMMON_WORDS.values()))
    failed = (size < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * size)
    return (
        measured.withColumn("_chars", F.length(body))
        .withColumn("_counts", character_counts(body, F.col("_chars") - F.col("word_chars"), F.col("n_symbols")))
        .withColumn("class_distance", F.when(F.col("_chars") >= CLASS_MIN_CHARS, _class_distance(F.col("_counts"), F.col("_chars"))))
        .withColumn("word_distance", F.when(size >= WORDS_MIN_WORDS, nearest))
        .withColumn("base_failed", failed)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.coalesce("class_distance", F.lit(0.0)) <= CLASS_MAX_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= WORDS_MAX_DISTANCE)
            # Always true. Only a deterministic verdict would be pushed, as a filter, below the columns it
            # is made of, which then would be computed anew for every word.
            & (F.spark_partition_id() >= 0),
        )
        .select(*names, *added)
    )

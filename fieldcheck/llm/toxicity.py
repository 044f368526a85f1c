"""Toxicity scores: boosted trees over dense text features, with calibrated probabilities.

The lexicon is learnt from labels: words and word beginnings that occur in far
more toxic than clean texts, each weighted by its log odds.  A text's features
are densities of lexicon words, how many stand near a second-person word, how
many are disguised with digits or signs, and shares of capitals and punctuation.
Training features use lexicon counts from the other half of the training texts,
so the trees never see a text's own words as evidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fieldcheck.portable import ship_by_value
from fieldcheck.session import shared_dir

ship_by_value(__name__)

# Labelled texts used for training at most, chosen by the hash of their id.
TRAINING_ROWS = 10_000
LEXICON_SIZE = 3_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 1.5
NEAR_WORDS = 5
MEMO_WORDS = 500_000

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")


def learn_lexicons(texts: DataFrame) -> list[dict[str, float]]:
    """Log odds by term: from all rows of ``text``, ``toxic``, ``half``, then without half 0, then without half 1.

    A term is a word with ``$`` behind it, or the first letters of words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.substring(w, 1, n)) for n in STEM_LENGTHS]
    whole = F.transform("words", lambda w: F.concat(w, F.lit("$")))
    terms = texts.withColumn("words", words).select("toxic", "half", F.explode(F.array_distinct(F.concat(whole, *stems))).alias("term"))
    def count(toxic: int, half: int) -> Column:
        return F.count_if((F.col("toxic") == toxic) & (F.col("half") == half))

    counts = terms.groupBy("term").agg(*(count(t, h).alias(f"n{t}{h}") for t in (0, 1) for h in (0, 1)))
    size = {(r.toxic, r.half): r["count"] for r in texts.groupBy("toxic", "half").count().collect()}
    total = [sum(n for (t, _), n in size.items() if t == toxic) for toxic in (0, 1)]
    common = (
        counts.where(f"n10 + n11 >= {MIN_TOXIC_TEXTS}")
        .withColumn("odds", F.log((F.col("n10") + F.col("n11")) / (total[1] + 1)) - F.log((F.col("n00") + F.col("n01") + 0.5) / (total[0] + 1)))
        .where(F.col("odds") > MIN_LOG_ODDS)
        .orderBy(F.desc(F.col("odds") * (F.col("n10") + F.col("n11"))), "term")
        .limit(LEXICON_SIZE)
        .collect()
    )
    lexicons = []
    for left_out in (None, 0, 1):
        halves = [h for h in (0, 1) if h != left_out]
        clean, toxic = (sum(size.get((t, h), 0) for h in halves) + 1 for t in (0, 1))
        odds = {}
        for row in common:
            n0, n1 = (sum(row[f"n{t}{h}"] for h in halves) for t in (0, 1))
            if n1 >= 2 and (value := math.log(n1 / toxic) - math.log((n0 + 0.5) / clean)) > MIN_LOG_ODDS:
                odds[row.term] = value
        lexicons.append(odds)
    return lexicons


class FeatureReader:
    """Turns texts into feature rows with one lexicon; remembers the words it has met."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.memo: dict[str, tuple[float, bool, bool]] = {}

    def word(self, raw: str) -> tuple[float, bool, bool]:
        """Weight, whether it is a second-person word, whether it is disguised."""
        plain = raw.lower().strip(".,;:!?\"'()#&%$*|-<>")
        weight = self.weight(plain)
        disguised = False
        if not weight and not plain.isalpha():
            weight = self.weight("".join(c for c in plain.translate(DISGUISE) if c.isalpha()))
            disguised = weight > 0
        return weight, plain in SECOND_PERSON, disguised

    def weight(self, word: str) -> float:
        get = self.lexicon.get
        return max(get(word + "$", 0.0), *(get(word[:n], 0.0) if len(word) >= n else 0.0 for n in STEM_LENGTHS))

    def features(self, text: str) -> list[float]:
        words = text.split()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo, hits, seconds = self.memo, [], []
        for at, raw in enumerate(words):
            known = memo.get(raw)
            if known is None:
                known = self.word(raw)
                # Most words say nothing; None would look unseen.
                known = memo[raw] = known if known[0] or known[1] else ()
            if known:
                if known[0]:
                    hits.append((at, *known))
                if known[1]:
                    seconds.append(at)
        n = max(1, len(words))
        weights = np.array([h[1] for h in hits] or [0.0])
        places = np.array([h[0] for h in hits])
        near = 0
        if hits and seconds:
            you = np.array(seconds)
            near = int((np.searchsorted(you, places + NEAR_WORDS, "right") > np.searchsorted(you, places - NEAR_WORDS)).sum())
        chars = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        size = max(1, int(chars.sum()))
        strong = int((weights > 3).sum())
        return [
            float(strong), strong / n, float(weights.sum()) / n, float(weights.max()), float(np.sort(weights)[-3:].sum()),
            near / n, float(sum(h[3] for h in hits)) / n, chars[65:91].sum() / size,
            chars[[33, 63]].sum() / size, chars[[35, 36, 37, 38, 42, 64]].sum() / size, chars[48:58].sum() / size, math.log1p(n),
        ]


def feature_column(spark: SparkSession, lexicons: list[dict[str, float]]):
    """A column function from text and lexicon number to features."""
    shared = spark.sparkContext.broadcast((lexicons, {}))

    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series, which: pd.Series) -> pd.Series:
        terms, readers = shared.value
        for k in set(which) - set(readers):
            readers[k] = FeatureReader(terms[k])
        return pd.Series([readers[k].features(t or "") for t, k in zip(texts, which, strict=True)], dtype=object)

    return features


@dataclass
class ToxicityModel:
    """A fitted scorer; without both kinds of labels every score is the share of toxic ones."""

    lexicon: dict[str, float]
    trees: Transformer | None
    calibration: Transformer | None
    base_rate: float

    def add_score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability that each text is toxic; null texts count as empty."""
        if self.trees is None:
            return df.withColumn(score, F.lit(self.base_rate))
        read = feature_column(df.sparkSession, [self.lexicon])
        rows = df.withColumn("_features", array_to_vector(F.coalesce(read(F.col(text).cast("string"), F.lit(0)), F.array())))
        return _calibrated(self.calibration, _margin(self.trees, rows)).withColumn(score, F.col("_calibrated")).drop("_features", "_margin", "_calibrated")


def _margin(trees: Transformer, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows)
    return scored.withColumn("_margin", vector_to_array("_probability")[1]).drop("_raw", "_probability", "_prediction")


def _calibrated(calibration: Transformer, rows: DataFrame) -> DataFrame:
    return calibration.transform(rows).withColumn("_calibrated", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_calibrated")))


def train(documents: DataFrame, labels: DataFrame, usable: Column, text: str = "text", id: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on labelled documents whose id satisfies ``usable``, at most about ``TRAINING_ROWS`` of them.

    Trees learn from four fifths of these texts, the calibration from the rest.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    marked = labels.where(usable & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("toxic")).where("toxic IS NOT NULL")
    part = min(1.0, TRAINING_ROWS / max(1, marked.count()))
    dice = F.pmod(F.xxhash64(F.lit("sample"), F.col(id)), F.lit(1_000_000))
    chosen = marked.where(dice < int(part * 1_000_000))
    rows = (
        documents.select(documents[id], documents[text].cast("string").alias("text"))
        .join(chosen, id)
        .select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64(F.lit("half"), F.col(id)), F.lit(10)).cast("int").alias("dice"))
        .withColumn("half", F.col("dice") % 2)
        .repartition(max(2, spark.sparkContext.defaultParallelism))
        .checkpoint()
    )
    kinds = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if min(kinds.get(0, 0), kinds.get(1, 0)) < 5:
        return ToxicityModel({}, None, None, kinds.get(1, 0) / max(1, sum(kinds.values())))
    lexicons = learn_lexicons(rows)
    read = feature_column(spark, lexicons)
    data = (
        rows.select("toxic", "dice", read("text", F.col("half") + 1).alias("values"))
        .select(F.col("toxic").cast("double").alias("toxic"), "dice", array_to_vector("values").alias("_features"))
        .coalesce(4)
        .checkpoint()
    )
    boosting = GBTClassifier(
        featuresCol="_features", labelCol="toxic", predictionCol="_prediction",
        maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7,
    )
    trees = boosting.setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(data.where("dice < 8"))
    held = _margin(trees, data.where("dice >= 8"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic", predictionCol="_calibrated").fit(held)
    return ToxicityModel(lexicons[0], trees, calibration, 0.0)

"""Quality scores learnt from labels: word vectors by random indexing, pooled per text, and a small network.

Every word has a random index vector with few entries other than zero.  A word's
own vector is the sum of the index vectors of the words around it in the training
texts, so words used alike have similar vectors.  A text is described by the mean
and the spread of its words' vectors; a network with one hidden layer turns these
into a score, and a temperature fitted on texts it hasn't seen makes the scores
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.portable import ship_by_value
from fieldcheck.session import shared_dir

ship_by_value(__name__)

# Labelled texts used for training at most, chosen by the hash of their id.
TRAINING_ROWS = 10_000
# Words with vectors of their own at most, the most frequent ones; the others share one by their shape.
VOCABULARY = 20_000
MIN_TEXTS = 3
DIMENSIONS = 64
NONZERO = 4
NEIGHBOURS = 2
HIDDEN = 32
EPOCHS = 60
# Words whose vectors are looked up at a time.
SLICE = 1 << 16

_TOKENS = re.compile(r"[^\W\d_]+|\d+|\n|[^\w\s]+|_+")
_SLICE_CHARS = 1 << 20


def tokens(text: str) -> Iterator[list[str]]:
    """Runs of letters, digits and signs, and line ends, for a megabyte of a long text at a time."""
    at = 0
    while len(text) - at > _SLICE_CHARS and (stop := text.find(" ", at + _SLICE_CHARS)) >= 0:
        yield _TOKENS.findall(text[at:stop])
        at = stop
    yield _TOKENS.findall(text[at:])


def shape(word: str) -> str:
    """What stands for a word without a vector of its own: its kind and rough length."""
    size = min(len(word), 16).bit_length()
    if word.isalpha():
        kind = "upper" if word.isupper() else "lower" if word.islower() else "title" if word.istitle() else "mixed"
    else:
        kind = "digits" if word.isdigit() else "signs"
    return f"\0{kind}{size}"


class Numbers(dict):
    """Word numbers; a word that isn't known has that of its shape, and 0 belongs to any other shape."""

    def __missing__(self, word: str) -> int:
        return self.get(shape(word), 0)


@dataclass
class WordVectors:
    numbers: Numbers
    vectors: np.ndarray

    def pool(self, text: str | None) -> np.ndarray:
        """Mean and spread of the vectors of a text's words, and the logarithm of their number."""
        n, total, squares = 0, np.zeros(self.vectors.shape[1]), np.zeros(self.vectors.shape[1])
        for words in tokens(text or ""):
            for at in range(0, len(words), SLICE):
                ids = [self.numbers[w] for w in words[at : at + SLICE]]
                rows = self.vectors[ids]
                n += len(ids)
                total += rows.sum(0)
                squares += np.einsum("ij,ij->j", rows, rows)
        mean = total / max(1, n)
        return np.concatenate([mean, np.sqrt(np.maximum(0, squares / max(1, n) - mean**2)), [np.log1p(n) / 10]])


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each word and each shape occurs."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            words = {w for part in tokens(text or "") for w in part}
            counts.update(words | {shape(w) for w in words})
            if len(counts) > 500_000:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def index_words(texts: DataFrame, vocabulary: int = VOCABULARY, dimensions: int = DIMENSIONS) -> WordVectors:
    """Learn word vectors from all rows of ``text``, at most ``vocabulary`` of them."""
    counted = texts.select("text").mapInPandas(count_texts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= MIN_TEXTS).orderBy(F.desc("n"), "word").limit(vocabulary).collect()
    numbers = Numbers({row.word: k + 1 for k, row in enumerate(frequent)})
    size = len(numbers) + 1
    rnd = np.random.default_rng(7)
    place = rnd.integers(0, dimensions, (size, NONZERO))
    sign = rnd.choice([-1.0, 1.0], (size, NONZERO))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * dimensions, np.float64)
        for batch in batches:
            for text in batch["text"]:
                for words in tokens(text or ""):
                    ids = np.array([numbers[w] for w in words], np.int64)
                    # A word's own index vector counts too, so that words in the same company stay apart.
                    for gap in range(min(NEIGHBOURS, len(ids) - 1) + 1) if len(ids) else ():
                        left, right = ids[: len(ids) - gap], ids[gap:]
                        for word, near in ((left, right), (right, left))[: 1 + (gap > 0)]:
                            np.add.at(total, (word[:, None] * dimensions + place[near]).ravel(), sign[near].ravel())
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    parts = texts.select("text").coalesce(4).mapInPandas(add_up, "total binary").collect()
    vectors = sum((np.frombuffer(p.total, np.float32) for p in parts), np.zeros(size * dimensions, np.float32)).reshape(size, dimensions)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return WordVectors(numbers, (vectors / np.maximum(length, 1e-9)).astype(np.float32))


@dataclass
class Network:
    """Standardised inputs, one hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = HIDDEN, epochs: int = EPOCHS, decay: float = 1e-3) -> Network:
    """Train on four fifths of the rows with Adam, then fit the temperature on the rest."""
    rnd = np.random.default_rng(7)
    held = np.arange(len(y)) % 5 == 4
    train_x, train_y = x[~held], y[~held]
    net = Network(train_x.mean(0), train_x.std(0) + 1e-3)
    net.weights = [rnd.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rnd.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    inputs, step = (train_x - net.centre) / net.scale, 0
    for _ in range(epochs):
        order = rnd.permutation(len(inputs))
        for at in range(0, len(order), 256):
            a, target = inputs[order[at : at + 256]], train_y[order[at : at + 256]]
            w1, b1, w2, b2 = net.weights
            inner = np.tanh(a @ w1 + b1)
            wrong = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -40, 40))) - target) / len(a)
            back = wrong[:, None] * w2 * (1 - inner**2)
            slopes = [a.T @ back + decay * w1, back.sum(0), inner.T @ wrong + decay * w2, wrong.sum(keepdims=True)]
            step += 1
            for w, slope, (mean, square) in zip(net.weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    logit, target = net.logit(x[held]), y[held]
    loss = {t: np.logaddexp(0, np.where(target > 0, -logit, logit) / t).sum() for t in np.geomspace(0.25, 8, 61)}
    net.temperature = float(min(loss, key=loss.get))
    return net


@dataclass
class QualityModel:
    """A fitted scorer; without both kinds of labels every score is the share of good ones."""

    words: WordVectors | None
    network: Network | None
    base_rate: float

    def add_score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability that each text is good.

        Null texts count as empty, which have a score too; repeated texts get equal
        scores.  A column named ``score`` is replaced.
        """
        if self.network is None:
            return df.withColumn(score, F.lit(self.base_rate))
        shared = df.sparkSession.sparkContext.broadcast((self.words, self.network))

        @F.pandas_udf("double")
        def rate(texts: pd.Series) -> pd.Series:
            words, network = shared.value
            return pd.Series(network.probability(np.array([words.pool(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

        return df.withColumn(score, rate(F.col(text).cast("string")))


def train(documents: DataFrame, labels: DataFrame, usable: Column, text: str = "text", id: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit on labelled documents whose id satisfies ``usable``, at most about ``TRAINING_ROWS`` of them.

    Rows without an id or a label aren't used; of several labels of one id the highest counts.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    marked = labels.where(usable & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("good")).where("good IS NOT NULL")
    part = min(1.0, TRAINING_ROWS / max(1, marked.count()))
    dice = F.pmod(F.xxhash64(F.lit("quality sample"), F.col(id)), F.lit(1_000_000))
    rows = (
        documents.select(documents[id], documents[text].cast("string").alias("text"))
        .join(marked.where(dice < int(part * 1_000_000)), id)
        .select(F.xxhash64(F.lit("quality order"), id).alias("place"), "text", F.col("good").cast("double").alias("good"))
        .repartition(max(2, spark.sparkContext.defaultParallelism))
        .checkpoint()
    )
    kinds = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    if min(kinds.get(0.0, 0), kinds.get(1.0, 0)) < 5:
        return QualityModel(None, None, kinds.get(1.0, 0) / max(1, sum(kinds.values())))
    words = index_words(rows)
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("binary")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.pool(t).astype(np.float32).tobytes() for t in texts], dtype=object)

    data = sorted((r.place, r.good, bytes(r.x)) for r in rows.select("place", "good", pooled("text").alias("x")).collect())
    x = np.array([np.frombuffer(row[2], np.float32) for row in data], np.float64)
    return QualityModel(words, fit_network(x, np.array([row[1] for row in data])), 0.0)

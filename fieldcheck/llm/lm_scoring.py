"""Log-probabilities of texts under a log-bilinear language model.

The model predicts a token from the three before it.  It has the same size for
every corpus: the ``OWN`` most frequent tokens have an entry, and so vectors, of
their own, and the others are spread by hash over ``SHARED`` entries.  Within a
shared entry a token has its smoothed share of the corpus counts, which stay in a
table and are joined, so every token of the corpus keeps its own probability.

Entries are grouped by frequency, and a probability is that of the group times that
of the entry within its group, both normalised.  Groups hold few frequent or many
rare entries, which keeps the scores per token far below the number of entries.
Tasks train on their share of the texts with noise-contrastive estimation, from one
common start, and what they learnt of each vector is averaged.

Without texts to learn from, every token is equally likely.  Repeated rows are
learnt from and scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.llm.frames import empty_if_null, task_slices
from fieldcheck.portable import ship_by_value
from fieldcheck.session import scratch_path, shared_dir

ship_by_value(__name__)

# Tokens with an entry of their own, and entries that the others share.
OWN = 1 << 16
SHARED = 1 << 12
CONTEXT = 3
WIDTH = 15
# Noise groups for each batch, and noise entries for each token within its group.
NOISE = 64
NOISE_WITHIN = 2
BATCH = 4096
# Tokens whose scores of all groups, or of all entries of a group, are held at once.
SCORED = 512
# Tokens that are scored together.
RUN = 1 << 17
# Characters of text that are split into tokens at once.
SPLIT = 1 << 22
RATE = 0.1
# Vectors that travel together when tasks' results are averaged.
BLOCK = 4096
END = ""


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space with A-Z lower-cased, then one end token."""
    # The space added to each text leaves an empty word behind it, which is the end.
    spaced = pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """``token`` and ``n`` over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, n = pc.value_counts(tokens_of(batch["text"]).flatten()).flatten()
            yield pa.record_batch({"token": token, "n": n})

    counted = texts.select(empty_if_null(text).alias("text")).mapInArrow(count, "token string, n bigint")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


class Network:
    """Vectors of entries as context and as prediction, of groups as prediction, and a scale for each distance.

    All are rows of one table.  Predicting rows end with a bias.
    """

    def __init__(self, shares: np.ndarray) -> None:
        """``shares`` are those of the entries, the most frequent first."""
        random, size = np.random.default_rng(7), len(shares)
        # A group ends where the roots of its shares add up to one: this makes the fewest scores per token.
        _, self.first, self.group, self.sizes = np.unique(np.cumsum(np.sqrt(shares)).astype("i8"), return_index=True, return_inverse=True, return_counts=True)
        self.shares = np.add.reduceat(shares, self.first)
        self.rows = random.standard_normal((2 * size + len(self.first) + CONTEXT, WIDTH + 1), "f4") * np.float32(0.1)
        self.target[:, -1] = np.log(shares / self.shares[self.group])
        self.group_target[:, -1] = np.log(self.shares)
        self.scale[:] = 1

    @property
    def target(self) -> np.ndarray:
        return self.rows[len(self.group) : 2 * len(self.group)]

    @property
    def group_target(self) -> np.ndarray:
        return self.rows[2 * len(self.group) : -CONTEXT]

    @property
    def scale(self) -> np.ndarray:
        return self.rows[-CONTEXT:, :WIDTH]

    def mix(self, contexts: np.ndarray) -> np.ndarray:
        """Scaled sum of the context's vectors, and a one for the bias."""
        out = np.zeros((len(contexts), WIDTH + 1), "f4")
        for j in range(CONTEXT):
            vectors = self.rows.take(contexts[:, j], 0)
            vectors *= self.rows[j - CONTEXT]
            out += vectors
        out[:, -1] = 1
        return out

    def log_probabilities(self, contexts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Natural logarithm of each entry's probability after its context."""
        mixed, group, out = self.mix(contexts), self.group[entries], np.empty(len(entries))
        for a in range(0, len(entries), SCORED):
            part = slice(a, a + SCORED)
            out[part] = _log_share(mixed[part], self.group_target, group[part])
        order = np.argsort(group)
        limits = np.append(0, np.cumsum(np.bincount(group, minlength=len(self.first))))
        for g in np.flatnonzero(np.diff(limits)):
            within = self.target[self.first[g] : self.first[g] + self.sizes[g]]
            for a in range(limits[g], limits[g + 1], SCORED):
                part = order[a : min(a + SCORED, limits[g + 1])]
                out[part] += _log_share(mixed.take(part, 0), within, entries[part] - self.first[g])
        return out


def _log_share(mixed: np.ndarray, target: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = mixed @ target.T
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(scores, out=scores) @ np.ones(len(target), "f4"))


class Learner:
    """Trains a network in steps whose size shrinks, for each row, with what the row has learnt."""

    def __init__(self, network: Network) -> None:
        self.network, self.random = network, np.random.default_rng(11)
        self.sums, self.steps = np.zeros(len(network.rows), "f4"), np.zeros(len(network.rows), "i4")
        self.group_ends = np.cumsum(network.shares)

    def learn(self, contexts: np.ndarray, entries: np.ndarray) -> None:
        """One noise-contrastive step: tell the true group from noise groups, and the true entry from others of its group."""
        net, size, n = self.network, len(self.network.group), len(entries)
        mixed, group = net.mix(contexts), net.group[entries]
        noise = np.minimum(np.searchsorted(self.group_ends, self.random.random(NOISE) * self.group_ends[-1]), len(net.first) - 1)
        expected = np.log(NOISE * net.shares).astype("f4")
        true, false = net.group_target.take(group, 0), net.group_target[noise]
        up = 1 - _sigmoid(np.einsum("nw,nw->n", mixed, true) - expected[group])
        down = -_sigmoid(mixed @ false.T - expected[noise])
        back = up[:, None] * true + down @ false

        sizes = net.sizes[group]
        drawn = (self.random.random((n, NOISE_WITHIN)) * sizes[:, None]).astype("i8")
        within = np.column_stack([entries, net.first[group][:, None] + drawn])
        vectors = net.target.take(within, 0)
        errors = -_sigmoid(np.einsum("nkw,nw->nk", vectors, mixed) - np.log(NOISE_WITHIN / sizes).astype("f4")[:, None])
        errors[:, 0] += 1
        back += np.einsum("nk,nkw->nw", errors, vectors)

        back[:, -1] = 0
        scale = np.zeros((CONTEXT, WIDTH + 1), "f4")
        for j in range(CONTEXT):
            scale[j] = np.einsum("nw,nw->w", back, net.rows.take(contexts[:, j], 0))
        scales = net.rows[-CONTEXT:].copy()
        self.move(contexts.T.ravel(), np.concatenate([back * row for row in scales]))
        self.move(size + within.ravel(), (errors[:, :, None] * mixed[:, None, :]).reshape(-1, WIDTH + 1))
        self.move(2 * size + np.concatenate([group, noise]), np.concatenate([up[:, None] * mixed, down.T @ mixed]))
        self.move(2 * size + len(net.first) + np.arange(CONTEXT), scale)

    def move(self, index: np.ndarray, steps: np.ndarray) -> None:
        """Move rows by the sums of their steps."""
        order = np.argsort(index)
        sorted_index = index[order]
        first = np.flatnonzero(np.diff(sorted_index, prepend=-1))
        found, total = sorted_index[first], steps.take(order[first], 0)
        # Most rows have one step; only the others need sums.
        counts = np.diff(first, append=len(index))
        several = np.flatnonzero(counts > 1)
        if len(several):
            summed = steps.take(order[np.repeat(counts > 1, counts)], 0)
            counts = counts[several]
            total[several] = np.add.reduceat(summed, np.cumsum(counts) - counts, axis=0)
        self.sums[found] += np.einsum("nw,nw->n", total, total) / total.shape[1]
        self.steps[found] += 1
        total *= (RATE / np.sqrt(self.sums[found] + 1e-8))[:, None]
        total += self.network.rows.take(found, 0)
        self.network.rows[found] = total

    def learnt(self) -> Iterator[pd.DataFrame]:
        """The rows that were moved, in blocks."""
        moved = np.flatnonzero(self.steps)
        for rows in np.split(moved, np.flatnonzero(np.diff(moved // BLOCK)) + 1):
            if len(rows):
                yield _packed(rows[0] // BLOCK, rows, self.steps[rows], self.network.rows[rows])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.clip(x, -30, 30)
    np.exp(np.negative(out, out=out), out=out)
    out += 1
    return np.reciprocal(out, out=out)


def words_of(text: str | None) -> list[bytes]:
    """The tokens of one text, in UTF-8."""
    return tokens_of(pa.array([text or ""])).flatten().cast("binary").to_pylist()


def contexts_of(classes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The classes before each token, nearest first; ends stand in before a text."""
    at = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
    out = np.full((len(classes), CONTEXT), end)
    for j in range(CONTEXT):
        some = np.flatnonzero(at > j)
        out[some, j] = classes[some - j - 1]
    return out


@dataclass
class Entries:
    """Where each token stands in the network, and the entries' smoothed counts, the largest first."""

    own: pa.Array
    own_places: np.ndarray
    shared: np.ndarray
    sizes: np.ndarray

    @property
    def end(self) -> int:
        return self.places([END.encode()])[0]

    def places(self, words: pa.Array | list[bytes]) -> np.ndarray:
        words = words if isinstance(words, pa.Array) else pa.array(words, "binary")
        found = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        out, others = self.own_places[found], np.flatnonzero(found < 0)
        out[others] = self.shared[[crc32(w) % len(self.shared) for w in words.take(others).to_numpy(zero_copy_only=False)]]
        return out


@dataclass
class LanguageModel:
    """Corpus counts and a trained network."""

    counts: DataFrame
    tokens: int
    distinct: int
    entries: Entries
    network: Network


def choose_entries(counts: DataFrame) -> Entries:
    """Own entries for the most frequent tokens and the end, shared ones for all others."""
    end = F.col("token") == END
    frequent = counts.orderBy(end.desc(), F.col("n").desc(), "token").limit(OWN)
    own = frequent.select(F.encode("token", "UTF-8").alias("token"), "n").toArrow()
    names, sizes = own["token"].to_pylist(), own["n"].to_numpy() + 1
    if END.encode() not in names:
        names, sizes = [*names, END.encode()], np.append(sizes, 1)
    # Every shared entry has room for one token that the corpus lacks.
    shared, bucket = np.ones(SHARED, "i8"), F.crc32(F.encode("token", "UTF-8")) % SHARED
    smoothed = (F.col("n") + 1).alias("n")
    everything = counts.groupBy(bucket.alias("bucket")).agg(F.sum(smoothed).alias("n")).toArrow()
    shared[everything["bucket"].to_numpy()] += everything["n"].to_numpy()
    np.subtract.at(shared, [crc32(name) % SHARED for name, size in zip(names, sizes, strict=True) if size > 1], sizes[sizes > 1])
    sizes = np.concatenate([sizes, shared])
    order = np.argsort(-sizes, kind="stable")
    place = np.empty(len(order), "i8")
    place[order] = np.arange(len(order))
    return Entries(pa.array(names, "binary"), place[: len(names)], place[len(names) :], sizes[order])


def train(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the tokens of all texts and train the network on all of them once."""
    spark = texts.sparkSession
    kept = scratch_path(spark, "token-counts")
    count_tokens(texts, text).write.parquet(kept)
    counts = spark.read.schema("token string, n bigint").parquet(kept)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    entries = choose_entries(counts)
    shares = entries.sizes / entries.sizes.sum()
    shared = spark.sparkContext.broadcast((entries, shares))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = None
        for batch in batches:
            entries, shares = shared.value
            learner = learner or Learner(Network(shares))
            for _, ids, starts in entry_runs(batch["text"], entries):
                contexts, order = contexts_of(ids, starts, entries.end), learner.random.permutation(len(ids))
                for a in range(0, len(ids), BATCH):
                    part = order[a : a + BATCH]
                    learner.learn(contexts[part], ids[part])
        if learner:
            yield from learner.learnt()

    # One learner per core: each hands over most of the network, and fewer that see more text average better.
    dealt = texts.select(texts[text].cast("string").alias("text")).coalesce(spark.sparkContext.defaultParallelism)
    learnt = dealt.mapInPandas(learn, LEARNT)
    means = learnt.repartition(task_slices(texts, 1), "block").mapInPandas(_average, LEARNT).toArrow()
    network = Network(shares)
    for rows, values in zip(means["rows"], means["values"], strict=True):
        network.rows[np.frombuffer(rows.as_py(), "i4")] = np.frombuffer(values.as_py(), "f4").reshape(-1, WIDTH + 1)
    return LanguageModel(counts, tokens, distinct, entries, network)


def _average(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean of each row of the network over the tasks that moved it, by the number of moves."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for frame in parts:
        for block, rows, steps, values in frame.itertuples(index=False):
            total, weight = sums.setdefault(block, (np.zeros((BLOCK, WIDTH + 1)), np.zeros(BLOCK, "i8")))
            at, steps = np.frombuffer(rows, "i4") - block * BLOCK, np.frombuffer(steps, "i4")
            total[at] += np.frombuffer(values, "f4").reshape(-1, WIDTH + 1) * steps[:, None]
            weight[at] += steps
    for block, (total, weight) in sums.items():
        at = np.flatnonzero(weight)
        yield _packed(block, at + block * BLOCK, weight[at], total[at] / weight[at, None])


def _packed(block: int, rows: np.ndarray, steps: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"block": [block], "rows": [rows.astype("i4").tobytes()], "steps": [steps.astype("i4").tobytes()], "values": [values.astype("f4").tobytes()]})


def entry_runs(texts: pd.Series, entries: Entries) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``RUN`` tokens: their words, the words' entries, and where each text starts."""
    plain = np.array(["" if text is None else text for text in texts], object)
    parts = np.cumsum([len(text) for text in plain]) // SPLIT
    words, places, starts = pa.array([], "binary"), np.zeros(0, "i8"), np.zeros(1, "i8")
    for part in np.split(plain, np.flatnonzero(np.diff(parts)) + 1):
        tokens = tokens_of(pa.array(part, "string"))
        found = tokens.flatten().cast("binary")
        words, places = pa.concat_arrays([words, found]), np.append(places, entries.places(found))
        starts = np.append(starts, starts[-1] + tokens.offsets.to_numpy()[1:])
        while starts[-1] >= RUN:
            b = np.searchsorted(starts, RUN)
            end = starts[b]
            yield words[:end], places[:end], starts[: b + 1]
            words, places, starts = words[end:], places[end:], starts[b:] - end
    if len(starts) > 1:
        yield words, places, starts


LEARNT = "block int, rows binary, steps binary, values binary"
PARTS = "n_tokens bigint, n_counted bigint, counted double, network double, rare array<string>"


def _scorer(df: DataFrame, model: LanguageModel):
    """Per text: sums over tokens with an entry of their own, over all tokens' entries, and the tokens whose counts are still missing."""
    shared = df.sparkSession.sparkContext.broadcast((model.entries, model.network))

    @F.pandas_udf(PARTS)
    def score(texts: pd.Series) -> pd.DataFrame:
        entries, network = shared.value
        logarithm, is_shared, rows = np.log10(entries.sizes), np.zeros(len(entries.sizes), "?"), []
        is_shared[entries.shared] = True
        for run, ids, starts in entry_runs(texts, entries):
            own, sizes = ~is_shared[ids], logarithm[ids]
            logs = network.log_probabilities(contexts_of(ids, starts, entries.end), ids) / np.log(10)
            # An entry of size one is that of an end token that no text had.
            seen = np.add.reduceat(own & (sizes > 0), starts[:-1], dtype="i8")
            counted, scored = (np.add.reduceat(x, starts[:-1]) for x in (np.where(own, sizes, 0), np.where(own, logs, logs - sizes)))
            others = np.flatnonzero(~own)
            rare, limits = run.take(others).cast("string").to_numpy(zero_copy_only=False).tolist(), np.searchsorted(others, starts)
            for k, size in enumerate(np.diff(starts)):
                rows.append((size, seen[k], counted[k], scored[k], rare[limits[k] : limits[k + 1]]))
        return pd.DataFrame(rows, columns=["n_tokens", "n_counted", "counted", "network", "rare"])

    return score


def score_texts(df: DataFrame, model: LanguageModel, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``df``.

    ``base_score`` is the smoothed unigram log10 probability, ``score`` the
    model's.  A null text is an empty one and consists of its end token.
    """
    spark = df.sparkSession
    shared_dir(spark)
    whole = model.tokens + model.distinct + 1
    kept = scratch_path(spark, "text-scores")
    body = df[text].cast("string")
    scored = df.select(df[id].alias("id"), F.xxhash64(df[id], body).alias("row"), _scorer(df, model)(body).alias("s"))
    scored.select("id", "row", "s.*").write.parquet(kept)
    texts = spark.read.parquet(kept)
    looked_up = (
        texts.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(F.avg(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log"), F.avg(F.col("n").isNotNull().cast("int")).alias("known"))
    )
    # Rows that are repeated share one average, which each multiplies by its own number of tokens.
    rare = F.size("rare")
    found = F.coalesce(F.col("log") * rare, F.lit(0.0))
    return (
        texts.join(looked_up, "row", "left")
        .select(
            F.col("id").alias(id),
            "n_tokens",
            (F.col("n_counted") + F.coalesce(F.round(F.col("known") * rare), F.lit(0))).cast("long").alias("n_known"),
            (F.col("counted") + found - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"),
            (F.col("network") + found).alias("score"),
        )
    )

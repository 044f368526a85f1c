"""Importance resampling, fill-in-the-middle examples and the quality classifier on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldcheck.llm import fill_in_middle, quality_classifier, queries, resampling

TEXTS = [None, "", " \n ", "one", "One two", "a-b a b  A", "É ß 漢字 the  end", "w" * 5000, "x<S>y", "the cat sat on the mat " * 9, "the cat sat on the mat " * 9]


@pytest.fixture(scope="module")
def texts(spark):
    # "weight", "n" and "score" clash with columns that operators add.
    rows = [(i, t, 1, 2, 0.5) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, 2, 0.5), (None, "no id", 1, 2, 0.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, weight int, n int, score double")


def words_of(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.mark.parametrize("size", [3, 40, 4 << 20])
@pytest.mark.parametrize("longest", [1, 2, 4])
def test_ngram_checksums_match_spelt_out_ngrams(size, longest):
    rnd = random.Random(4)
    texts = [*TEXTS, *("".join(rnd.choices("ab é-漢\n7Z", k=rnd.randint(0, 300))) for _ in range(60)), "q" * 200 + " " + "r" * 70_000 + " s"]
    got = [Counter() for _ in texts]
    sizes = Counter()
    for number, words, crc in resampling.ngram_checksums(texts, longest, size):
        got[number].update(crc.tolist())
        sizes[number] += words
    for number, text in enumerate(texts):
        words = words_of(text)
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        assert got[number] == Counter(zlib.crc32(r.encode()) for r in runs) and sizes[number] == len(words)


def test_weights_and_draw_match_brute_force(spark, texts):
    target = spark.createDataFrame([("the cat",), (None,), ("the end the end",)], "text string")
    model = resampling.fit(texts, target, buckets=50)
    drawn = resampling.draw(model.add_weight(texts).drop("text"), percent=50, min_words=1).collect()

    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(x.encode()) % 50 for x in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]

    s = Counter(b for r in texts.collect() for b in buckets(r.text))
    t = Counter(b for r in target.collect() for b in buckets(r.text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for r in texts.collect():
        found = buckets(r.text)
        weight = sum(gain[b] for b in found) // max(1, len(found))
        h = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), bool(found)))
    assert Counter((r.doc_id, r.n_features, r.weight, r.score, r.n_words > 0) for r in drawn) == Counter(expected)
    able = sorted((x for x in expected if x[4]), key=lambda x: (-x[3], x[0] is None, x[0] or 0))
    ranked = sorted((r for r in drawn if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(able) // 2 + 1))
    assert [r.doc_id for r in ranked] == [x[0] for x in able[: len(ranked)]]


@pytest.mark.parametrize("buckets", [50, 10_000, 70_000])
def test_stored_ngrams_replace_the_texts(spark, texts, tmp_path, buckets):
    target = spark.createDataFrame([("the cat",), (None,)], "text string")
    resampling.add_ngrams(texts, buckets=buckets).drop("text").write.parquet(f"{tmp_path}/ngrams")
    stored = spark.read.parquet(f"{tmp_path}/ngrams")
    model, plain = resampling.fit(stored, target, buckets=buckets, ngrams="ngrams"), resampling.fit(texts, target, buckets=buckets)
    assert (model.gains == plain.gains).all()
    weighed = model.add_weight(stored, ngrams="ngrams").drop("ngrams")
    assert Counter(weighed.collect()) == Counter(plain.add_weight(texts).drop("text").collect())


def test_nothing_is_drawn_from_an_empty_table(spark, texts):
    none = texts.limit(0)
    assert resampling.draw(resampling.fit(none, none).add_weight(none), 25, 20).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.01, 0.4, 0.97, 1.0])
def test_boundary_set_selects_like_a_sorted_array(share):
    rnd = np.random.default_rng(3)
    blocks = [np.flatnonzero(rnd.random(1 << 16) < share), np.arange(0), np.arange(5, 900), np.flatnonzero(rnd.random(1 << 16) < share / 2)]
    found = fill_in_middle.BoundarySet(blocks)
    flat = np.concatenate([b + k * (1 << 16) for k, b in enumerate(blocks)])
    assert len(found) == len(flat)
    for k in {0, len(flat) - 1, *rnd.integers(0, len(flat), 300).tolist()}:
        assert found.select(k) == flat[k]


def test_texts_are_cut_at_whole_units():
    text = "Ein Bär\n läuft\t漢 " * 9000
    for unit, pattern in {"character": r"(?s)(?=.)", "word": r"(?<!\S)(?=\S)", "line": r"(?m)^(?!\Z)"}.items():
        places = fill_in_middle.BoundarySet(fill_in_middle.boundaries(text.encode(), unit))
        starts = sorted({0, len(text), *(m.start() for m in re.finditer(pattern, text))})
        assert len(places) == len(starts)
        for k in (0, 1, len(starts) // 2, len(starts) - 2, len(starts) - 1):
            assert places.select(k) == len(text[: starts[k]].encode())


def test_examples_match_plain_slices_and_give_the_text_back(spark, texts):
    made = fill_in_middle.fill_in_middle(texts).withColumn("back", fill_in_middle.restored(queries.F.col("output"), queries.F.col("form"))).collect()
    assert len(made) == texts.count() and {"weight", "score"} <= set(made[0].asDict())
    for r in made:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or "<S>" in text or h[2] % 100 >= 90
        forms = {"psm": f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}", "spm": f"<S>{text[high:]}<P>{text[:low]}<M>{text[low:high]}"}
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        sizes = (None, None) if plain else (low, high - low)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(text), form, *sizes, forms.get(form, text), text)
    assert fill_in_middle.fill_in_middle(texts.limit(0)).count() == 0


def test_quality_is_learnt_from_labels(spark):
    rnd = random.Random(2)

    def text(good):
        words = rnd.choices(["tree", "house", "green", "runs", "the", "of"], k=40)
        return " ".join(words if good else (w + "&&&" for w in words))

    # Invented texts: every fourth one is spoilt by signs.
    docs = spark.createDataFrame([(i, text(i % 4 > 0)) for i in range(800)] + [(None, "x"), (900, None), (901, ""), (902, "tree " * 300_000)], "doc_id bigint, text string")
    labels = docs.where("doc_id < 800").selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    model = quality_classifier.train(docs, labels, docs.doc_id < 500)
    scored = {r.doc_id: r.score for r in model.add_score(docs).collect()}
    assert all((scored[i] > 0.5) == (i % 4 > 0) for i in range(500, 800))
    assert scored[900] == scored[901] and all(0 <= s <= 1 for s in scored.values())
    assert model.add_score(docs.limit(0)).count() == 0
    assert {r.score for r in quality_classifier.train(docs, labels.limit(0), docs.doc_id < 500).add_score(docs).collect()} == {0.0}


def test_quality_scores_of_held_out_documents(spark, sf001):
    scores = queries.quality_scores(spark, sf001)
    rows = scores.join(queries.table(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) > 0.93 * len(rows)
    assert scores.count() == queries.table(spark, sf001, "documents").count()

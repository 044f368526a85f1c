"""Text operators against brute force, on small invented rows with nulls, ties and repeats."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fieldcheck.llm import byte_bpe, decontamination, lm_scoring, quality, queries, sharding, simhash, token_files, toxicity, url_rules, warc
from fieldcheck.operators.components import connected_components

TEXTS = [
    None, "", " \n ", "one", "One two", "a b c a b c d\na b c\nx\nx", "É ß 漢字 the  end", "w" * 5000,
    "the cat sat on the mat and the cat ran " * 40, "the cat sat on the mat and the cat ran " * 40,
]


@pytest.fixture(scope="module")
def texts(spark):
    # "kept" and "score" clash with columns that operators add.
    rows = [(i, t, "x", 1.0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1.0), (None, "no id", "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, score double")


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("b.com", "/en/", "block"), ("a.b.com", "/en/", "allow"), ("b.com", "", "block"), ("b.com", "", "allow")]
    urls = [None, "", "b.com/en/", "http://B.com/en/x?q", "http://a.b.com/en/", "http://xb.com/en/", "http://b.com", "http://b.com#/en/", "x://c.org/", "x://.com/"] * 2

    def judge(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        return (host.lower(), path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    got = url_rules.judge_urls(pages, url_rules.rule_frame(spark, rules)).collect()
    assert collections.Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in got) == collections.Counter((u, *judge(u)) for u in urls)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_frame(spark, rules)).count() == 0


def test_url_with_very_many_labels(spark):
    rules = url_rules.rule_frame(spark, [("com", "/", "allow"), ("a.b.com", "/en/", "block"), ("b.com", "", "allow")])
    hosts = ["a." * 40_000 + "b.com", "a." * 40_000 + "c.com", "b" * 80_000 + ".com", "x." * 40_000 + "org"]
    pages = spark.createDataFrame([(k, f"http://{host}/en/{'y' * 50_000}") for k, host in enumerate(hosts)], "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.b.com/en/", "block"), 1: ("com/", "allow"), 2: ("com/", "allow"), 3: (None, "allow")}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == len(hosts)


def test_quality_counts(texts):
    for r in quality.judge_quality(texts.where("doc_id IS NOT NULL")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or len(repeated) > len(words) / 2) and (not r.kept or not r.base_failed)


def test_shards_are_even_and_stable(texts):
    names = [f"s{k}" for k in range(7)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(collections.Counter(before).values()) - min(collections.Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 6) < 200
    placed = sharding.place_on_shards(texts, names, ["doc_id"])
    assert placed.count() == texts.count() and {r.shard for r in placed.where("doc_id = 3").collect()}.__len__() == 1


def test_encoding_matches_the_tokenizer_library():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    want = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rnd = byte_bpe.TextEncoder(ranks), random.Random(3)
    made = ["".join(rnd.choices("aab the in  éß\n1!漢'sT\t\xa0", k=rnd.randint(0, 40))) for _ in range(3000)]
    for text in [*made, *filter(None, TEXTS), "ab" * 20_000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.encode_ordinary(text)


def test_decoding_gives_the_text_back(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.add_token_ids(texts, ranks)
    for r in coded.withColumn("back", byte_bpe.decoder(spark, ranks)("token_ids")).collect():
        assert bytes(r.back) == (r.text or "").encode()


def test_round_trip_of_documents_matches_the_tokenizer_library(spark, sf001, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in queries.token_digests(spark, sf001).collect()}
    documents = queries.table(spark, sf001, "documents").collect()
    assert len(found) == len(documents)
    for r in documents:
        ids = library.encode_ordinary(r.text or "")
        assert (found[r.doc_id].n_tokens, found[r.doc_id].ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert found[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert byte_bpe.add_round_trip(texts.limit(0), ranks).count() == 0


def test_encoded_documents_decode_to_their_text(spark, texts):
    rows = corpus_pipeline.encode_texts(spark, texts.where("doc_id > 0"), "").collect()
    assert rows and all(r.decoded_sha256 == hashlib.sha256(TEXTS[r.doc_id].encode()).hexdigest() for r in rows)


def test_near_duplicates_match_all_pairs():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rnd.integers(0, 64, (600, 2), dtype=np.uint64)
    prints = np.unique(base[rnd.integers(0, 40, 600)] ^ flips[:, 0] ^ flips[:, 1])
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = simhash._forest(*np.nonzero(near), len(prints))
    links = list(simhash.compare_tiles(np.zeros(len(prints), int), prints, tile=32))
    place = {int(p): i for i, p in enumerate(prints)}
    a, b = (np.array([place[int(x)] for link in links for x in link[k]]) for k in (0, 1))
    assert (simhash._forest(a, b, len(prints)) == label).all()


def test_near_duplicate_groups(texts):
    rows = simhash.near_duplicate_groups(texts).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == texts.count() and group[0] == group[1] == group[2] == 0 and group[8] == group[9] == 8
    assert simhash.near_duplicate_groups(texts.limit(0)).count() == 0


def test_fingerprints_match_a_plain_implementation(spark, sf001, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    documents = {r.doc_id: r.text for r in queries.table(spark, sf001, "documents").where("length(text) < 3000").collect()}
    found = {r.doc_id: r for r in queries.near_duplicates(spark, sf001).collect()}
    assert all(found[i].fingerprint == f"{plain(t):016x}" for i, t in documents.items())
    # One group of copies that holds most of the rows.
    hot = spark.range(3000).selectExpr("id AS doc_id", "if(id % 5 = 0, concat('w', id, ' x', id, ' y', id, ' z', id), 'the same few words again') AS text")
    rows = simhash.near_duplicate_groups(hot).collect()
    assert len(rows) == 3000 and {r.component_id for r in rows if r.doc_id % 5} == {1}


def test_one_document_of_each_near_duplicate_group_stays(spark):
    words = [" ".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for k in range(5)]
    rows = [(None, words[0]), (None, words[1]), (None, words[1]), (7, words[2]), (7, words[2]), (None, words[3]), (9, words[3]), (8, words[3]), (7, words[4])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    want = [(None, words[0]), (None, words[1]), (7, words[2]), (8, words[3]), (7, words[4])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_benchmark_passages_match_brute_force():
    rnd = random.Random(5)
    for _ in range(150):
        items = [(i, " ".join(rnd.choices("abcde", k=rnd.randint(0, 6)))) for i in range(3)] + [(9, None)]
        docs = [" ".join(rnd.choices([*"abcde", "X-Y"], k=rnd.randint(0, 40))) for _ in range(6)]
        docs += [None, docs[0]]
        for text, (size, spans, found) in zip(docs, decontamination.find_in_shard(docs, *decontamination.phrase_table(items, 3)), strict=True):
            words, hit, which = decontamination.words_of(text), set(), set()
            for item, body in items:
                phrase = decontamination.words_of(body)
                n = min(3, len(phrase))
                for p in range(len(words) - n + 1 if n else 0):
                    if any(words[p : p + n] == phrase[q : q + n] for q in range(len(phrase) - n + 1)):
                        hit |= set(range(p, p + n))
                        which.add(item)
            assert (size, {i for a, b in spans for i in range(a, b)}, set(found)) == (len(words), hit, which)


def test_passages_are_cut_from_texts(spark):
    docs = spark.createDataFrame([("Before, ONE two-three! after",), (None,), ("clean",)], "text string")
    items = spark.createDataFrame([(1, "one two three"), (None, ""), (1, "one two three")], "item_id bigint, text string")
    found = decontamination.find_benchmark_passages(docs, items)
    assert [r[0] for r in found.select(decontamination.remove_spans("text", "spans")).collect()] == ["Before, ! after", None, "clean"]


@pytest.mark.parametrize("block_chars", [50_000_000, 20])
def test_passages_are_cut_where_they_are_found(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([("Before, ONE two-three! four five; after six",), (None,), ("clean",), ("",)], "text string")
    items = spark.createDataFrame([(1, "one two three"), (2, "three four"), (3, "six"), (None, "five"), (4, None)], "item_id bigint, text string")
    found = decontamination.find_benchmark_passages(docs, items, cleaned="cut")
    got = [(r.n_words, [tuple(s) for s in r.spans], r.item_ids, r.cut) for r in found.collect()]
    assert got == [(8, [(1, 6), (7, 8)], [1, 2, 3], "Before, ; after "), (0, [], [], None), (1, [], [], "clean"), (0, [], [], "")]
    assert [r.cut for r in found.select(decontamination.remove_spans("text", "spans").alias("cut")).collect()] == [r[3] for r in got]


def test_cutting_passages_takes_one_python_worker_a_task(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = corpus_pipeline.cut_benchmark_passages(spark, docs, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_model_probabilities_sum_to_one():
    net = lm_scoring.Network(np.full(20, 0.05))
    for context in ([1, 2, 3], [0, 0, 0]):
        assert np.exp(net.log_probabilities(np.array([context] * 20), np.arange(20))).sum() == pytest.approx(1, abs=1e-4)


def test_model_tells_infrequent_words_apart_by_context(spark):
    rnd = random.Random(5)
    # 300 invented pairs: each first word is always followed by its own second word.
    rows = [(i, " ".join(f"a{k} b{k}" for k in rnd.choices(range(300), k=50))) for i in range(800)]
    model = lm_scoring.train(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1))
    pairs = [(k, f"a{k} b{k}") for k in range(300)] + [(300 + k, f"a{k} b{(k + 7) % 300}") for k in range(300)]
    scores = {r.doc_id: r.score for r in lm_scoring.score_texts(spark.createDataFrame(pairs, "doc_id bigint, text string"), model).collect()}
    assert sum(scores[k] > scores[300 + k] for k in range(300)) > 270


def test_whole_batches_are_split_like_single_texts():
    rnd = random.Random(6)
    texts = ["", " ", *("".join(rnd.choices("aBÉé漢 \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\x00", k=rnd.randint(0, 12))) for _ in range(3000))]
    assert lm_scoring.tokens_of(pa.array(texts)).cast(pa.list_(pa.binary())).to_pylist() == [[*t.encode().lower().split(), b""] for t in texts]


@pytest.mark.parametrize("own", [lm_scoring.OWN, 5])
def test_unigram_scores(texts, monkeypatch, own):
    monkeypatch.setattr(lm_scoring, "OWN", own)
    model = lm_scoring.train(texts)
    counts = collections.Counter(w for r in texts.collect() for w in lm_scoring.words_of(r.text))
    whole = sum(counts.values()) + len(counts) + 1
    rows = {r.doc_id: r for r in lm_scoring.score_texts(texts, model).collect()}
    for i, text in enumerate(TEXTS):
        words = lm_scoring.words_of(text)
        assert rows[i].n_tokens == rows[i].n_known == len(words)
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / whole) for w in words))


def test_tokens_of_a_shared_entry_divide_its_probability(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "OWN", 3)
    monkeypatch.setattr(lm_scoring, "SHARED", 2)
    words = [f"w{k}" for k in range(20)]
    model = lm_scoring.train(spark.createDataFrame([(k, " ".join(words[k:])) for k in range(20)], "doc_id bigint, text string"))
    scored = lm_scoring.score_texts(spark.createDataFrame([(k, w) for k, w in enumerate([*words, ""])], "doc_id bigint, text string"), model)
    end, start = model.entries.end, [model.entries.end] * lm_scoring.CONTEXT
    total = 0
    for r in scored.collect():
        place = model.entries.places(lm_scoring.words_of(words[r.doc_id]))[0] if r.doc_id < 20 else None
        after = start if place is None else [place, *start[1:]]
        total += 10 ** (r.score - model.network.log_probabilities(np.array([after]), np.array([end]))[0] / np.log(10)) if place is not None else 10**r.score
    # What is missing to one is kept for tokens that the texts lack.
    assert 0.9 < total < 1


def test_held_out_documents_are_likelier_than_by_counts_alone(spark, sf001):
    rows = queries.text_log_probabilities(spark, sf001).where("held_out")
    score, base = rows.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert score > base + 0.05


def test_empty_tables_have_no_scores(texts):
    model = lm_scoring.train(texts.limit(0))
    assert lm_scoring.score_texts(texts.limit(0), model).count() == 0
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in lm_scoring.score_texts(texts, model).collect())


def test_archives_round_trip(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n12345\r\n\r\n"  # made up to look like a record
    big = fake * 30
    pages = [(1, "u", big), (2, None, big), (3, "u\r\nv", fake), (4, "u", None), (5, "u", ""), (6, "u", "é" * 70_000)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), path)
    rows = warc.read_archives(spark, path, block_bytes=2000).withColumn("page", warc.page_of(F.col("record_id"))).collect()
    got = {r.page: (r.record_type, bytes(r.payload).decode(), r.payload_bytes) for r in rows}
    want = {i: ("response", h or "", len((h or "").encode())) for i, _, h in pages} | {1: ("revisit", "", len(big))}
    assert got == want and len(rows) == len(pages)


def test_repeated_page_ids_keep_their_own_payloads(spark, tmp_path):
    same, other = "same " * 300, "other " * 300
    pages = [(1, same), (1, same), (1, other), (1, "short"), (2, same)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, html string").selectExpr("*", "'u' AS url"), path)
    rows = warc.read_archives(spark, path).withColumn("page", warc.page_of(F.col("record_id"))).collect()
    got = sorted((r.page, r.record_type, bytes(r.payload).decode()) for r in rows)
    assert got == sorted([(1, "revisit", "")] * 2 + [(1, "response", other), (1, "response", "short"), (2, "response", same)])


def test_archives_keep_pages_with_long_urls(spark, tmp_path):
    pages = [(i, "u" * (200_000 if i % 3 == 1 else 5), f"page {i}") for i in range(9)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), path)
    for block_bytes in (1000, 150_000, 8 << 20):
        rows = warc.read_archives(spark, path, block_bytes).collect()
        assert sorted((r.target_uri, bytes(r.payload).decode()) for r in rows) == sorted((u, h) for _, u, h in pages)


@pytest.mark.parametrize("block_bytes", [100, 8 << 20])
def test_damaged_archives_raise_an_error(spark, tmp_path, block_bytes):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n12345\r\n\r\n"
    # Damaged on purpose: a stray byte between two records.
    (tmp_path / "a.warc").write_bytes(record * 3 + b"x" + record)
    with pytest.raises(Exception, match="no record header"):
        warc.read_archives(spark, str(tmp_path), block_bytes).collect()


def test_token_counts_across_blocks(spark, tmp_path):
    documents = [[1, 2, 3], [], [7] * 25, [7], []]
    ids = [i for d in documents for i in [*d, 9]] + [4, 4]
    (tmp_path / "tokens").mkdir()
    np.array(ids, "<u2").tofile(tmp_path / "tokens" / "a.bin")
    rows = token_files.count_document_tokens(spark, str(tmp_path / "tokens"), 9, block_tokens=4).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == [3, 0, 25, 1, 0, 2]


def test_toxicity_finds_learnt_words(spark):
    rnd = random.Random(2)
    # Invented insults in otherwise neutral text.
    rows = [(i, " ".join(rnd.choices("red blue green tree house".split(), k=30) + ["blargh you"] * (i % 4 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    scored = toxicity.train(docs, labels, docs.doc_id < 400).add_score(docs).where("doc_id >= 400").collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert toxicity.train(docs, labels.limit(0), docs.doc_id < 400).add_score(docs).count() == 600

"""Corpus operators against brute force on small tables made up for these
tests."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boletim.llm import components, mixing, neural, pieces, repeats, simhash, syncmers, topk


def test_quotas_reshare_what_a_source_cannot_give():
    assert mixing.quotas({"a": 10, "b": 1000, None: 1000}) == {"a": 20, "b": 2995 / 3, None: 2 * 2995 / 3}
    assert mixing.quotas({}) == {}


def test_flow_repeats_as_little_as_possible():
    # "b" can only be filled by the shared pattern, so "a" gives way and repeats its own.
    assert mixing.route([(("a", "b"), 10), (("a",), 10)], {"a": 12, "b": 8}, 2) == [10, 10]
    assert sum(mixing.route([(("a", "b"), 10), (("a",), 4)], {"a": 8, "b": 10}, 2)) == 18
    assert mixing.route([(("a",), 10), (("b",), 10)], {"a": 50, "b": 5}, 2) == [20, 5]


def test_mix_meets_its_quotas(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POOL", 20)
    draw = random.Random(1)
    rows = [(i, draw.choice([["a"], ["a", "b"], [None], []]), draw.choice([1, 3, 10, 200, None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    total = {s: sum(z or 0 for _, m, z in rows if s in m) for s in ("a", "b", None)}
    wanted = {"a": total["a"] * 0.7, "b": total["b"] * 0.5, None: total[None] * 1.3}
    got = mixing.plan(docs, wanted, seed=3).copies(docs).collect()
    assert len(got) == 1500 and max(r.copies for r in got) <= 2 and all(r.copies == 0 for r in got if not r.sources)
    taken = lambda s: sum((r.size or 0) * r.copies for r in got if s in r.sources)
    # Each of the three patterns ends within one of its documents, of 200 words at most.
    assert abs(taken(None) - wanted[None]) < 200
    assert abs(taken("a") - wanted["a"] - wanted["b"]) < 400
    assert {(r.doc_id, r.copies) for r in mixing.plan(docs, wanted, seed=3).copies(docs).collect()} == {(r.doc_id, r.copies) for r in got}


def test_pieces_decode_and_match_the_library_without_dropout(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "a  b\n c", "therefore the mentioning", "é 日本 \x00\t 𝔘", "a▁b", "x" * 3000, "w " * 2000]
    library = SentencePieceProcessor(model_file=path)
    for text, ids in zip(texts[1:6], pieces.Encoder(path).encode(texts[1:6]), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pieces.encode(docs, path, dropout=0.3).orderBy("doc_id").collect()
    assert all(r.lossless and r.n_pieces == len(r.pieces) for r in got) and [r.n_pieces for r in got[:2]] == [0, 0]
    mixed = pieces.Encoder(path, 0.5, 0).encode(["mentioning therefore"] * 8, list(range(8)))
    assert len(set(mixed)) > 1


def test_texts_without_spaces_match_the_library(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, draw = SentencePieceProcessor(model_file=path), random.Random(4)
    signs = ["aeinorst", "昨日私は川のそば古い家", "xyz09-_", "éαж𝔘a"]
    texts = ["".join(draw.choices(letters, k=size)) for letters in signs for size in (1023, 1024, 2700, 9000)]
    texts += ["the" * 3000, "=" * 5001, "thereforementioning" * 400, "ab " + "of" * 900 + " ba"]
    for text, ids in zip(texts, pieces.Encoder(path).encode(texts), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)
    monkeypatch.setattr(pieces, "REMEMBERED_CHARS", 0)
    # Long words skip the same merges as short ones.
    side_by_side = pieces.Encoder(path, 0.3).encode(["therefore" * 50], [7])
    monkeypatch.setattr(pieces, "LONGEST", 8)
    monkeypatch.setattr(pieces.Encoder, "_split_long", lambda self, word: [word])
    assert pieces.Encoder(path, 0.3).encode(["therefore" * 50], [7]) == side_by_side


def test_each_occurrence_skips_merges_of_its_own(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, " ".join(["the"] * 3000)) for i in range(2)], "doc_id long, text string")
    usual = np.frombuffer(pieces.Encoder(path).encode(["the"])[0], np.int32).tolist()
    found = [r.pieces for r in pieces.encode(docs, path, dropout=0.1).collect()]
    assert len(usual) == 1 and found[0] != found[1]
    # Three merges build the word, and each is skipped in a tenth of all cases; some words are then built by others.
    assert all(0.9**3 - 0.03 < p.count(usual[0]) / 3000 < 0.95 for p in found)
    texts = ["mentioning therefore the unbelievable"] * 50
    remembered = pieces.Encoder(path, 0.3).encode(texts, list(range(50)))
    monkeypatch.setattr(pieces, "REMEMBERED_CHARS", 0)
    assert pieces.Encoder(path, 0.3).encode(texts, list(range(50))) == remembered


@pytest.mark.parametrize("dropout", [0.3, 0.95])
def test_words_that_occur_once_are_encoded_once(monkeypatch, dropout):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = " ".join(f"therefore{i}" for i in range(500))
    twice = pieces.Encoder(path, dropout).encode([text, text], [1, 2])
    merge, encoded = pieces._merge, []
    monkeypatch.setattr(pieces, "_merge", lambda words, symbols, skipped: encoded.append(len(symbols)) or merge(words, symbols, skipped))
    encoder = pieces.Encoder(path, dropout)
    assert encoder.encode([text], [1]) == twice[:1] and encoder.decode(twice[0]) == text
    assert sum(encoded) == 500


def _least(nodes, linked):
    seen = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((seen[a], seen[b]))
        seen = {n: low if x == high else x for n, x in seen.items()}
    return seen


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(i, 100) for i in range(101, 140)] + [(7, 7), (3, 2), (3, 2)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _least({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}


def test_links_within_a_distance_join_all_that_are_near(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAST_SPLIT", 20)  # so that large shards are split over tasks
    draw = random.Random(2)
    points = {draw.getrandbits(64) for _ in range(150)}
    middle = draw.getrandbits(64)
    points |= {middle ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(9))) for _ in range(250)}
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(points))]
    found = components.components(simhash.links(spark.createDataFrame(rows, "first long, fingerprint long")))
    near = [(i, j) for i, p in rows for j, q in rows[:i] if ((p ^ q) & (2**64 - 1)).bit_count() <= 4]
    want = _least([i for i, _ in rows], near)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in want.items() if n != c}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, None), (2, ""), (3, " \n"), (4, text), (5, text.upper()), (6, text + " more"), (7, "other words here"), (7, "other words here")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _cut(texts):
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        covered = {j for i in range(len(t) - 199) if count[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        yield bytes(b for j, b in enumerate(t) if j not in covered)


def test_repeated_strings_are_cut_exactly(spark, monkeypatch):
    draw = random.Random(3)
    some = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passage = some(400)
    texts = [some(draw.randrange(150)) + passage[draw.randrange(150) :] + some(draw.randrange(150)) for _ in range(60)]
    texts += ["ab" * 300, "x" * 199, "y" * 200, "z" * 201, "", None, some(500), passage, passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = list(_cut([(t or "").encode() for t in texts]))
    for least, chunk in ((1000, repeats.CHUNK), (2, 97)):
        monkeypatch.setattr(repeats, "LEAST_HOT", least)
        monkeypatch.setattr(repeats, "CHUNK", chunk)
        got = repeats.cut_repeats(docs).orderBy("doc_id").collect()
        assert [bytes(r.text) for r in got] == want
        assert all(r.n_bytes - r.n_removed == len(r.text) for r in got)


def test_long_texts_lose_only_what_is_repeated(spark):
    draw = random.Random(6)
    some = lambda n: draw.randbytes(n // 2).hex()
    unique, passage = some(2_300_000), some(600)
    middle = repeats.CHUNK - 300  # the passage lies across a border of the parts that are hashed
    rows = [(1, unique), (2, f"{some(middle)}<{passage}>{some(1_200_000)}[{passage}]")]
    got = {r.doc_id: r for r in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, bytes(got[1].text).decode()) == (0, unique)
    assert (got[2].n_removed, got[2].n_spans, bytes(got[2].text).decode()) == (1200, 2, rows[1][1].replace(passage, ""))


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    monkeypatch.setattr(topk, "STARTERS", 20)
    random_ = np.random.default_rng(4)
    vectors = random_.normal(0, 1, (6, 8))[random_.integers(0, 6, 400)] * random_.uniform(0.2, 2, (400, 1)) + random_.normal(0, 0.05, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [0.0] * 8), (405, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (400, 401, 402)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in topk.top_products(table, F.col("vec_id") % 5 == 0).collect()) == sorted(want)


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    words = [f"w{i * i % 97}" for i in range(80)]
    rows = [" ".join(words), "x y z " + " ".join(words), " ".join(words[:40]), "few", None, "", "few words"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string").select("i", syncmers.anchors(F.col("t")).alias("a"))
    a = {r.i: r.a for r in found.collect()}
    assert a[1][-len(a[0]) + 1 :] == a[0][1:] and a[2] == a[0][: len(a[2])] and len(a[3]) == 1 and a[4] == a[5] and len(a[6]) > 1


def test_half_of_a_short_or_unspaced_text_is_found(spark):
    rows = [
        ("the old house by the river was sold last week", "the old house by the people of another town entirely"),
        ("昨日私は川のそばの古い家を見ました", "昨日私は川のそばで友達と昼ご飯を食べた"),
        ("บ้านเก่าริมแม่น้ำถูกขายไป", "บ้านเก่าริมแม่กลองยังสวยอยู่"),
    ]
    found = spark.createDataFrame(rows, "a string, b string").select(syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).alias("x"))
    assert all(0.1 < r.x < 0.9 for r in found.collect())


def test_likeness_counts_repeated_anchors(spark):
    rows = [([1, 1, 1, 2, 5], [1, 2, 1, 3]), ([7] * 40 + [8], [7] * 20 + [9] * 21), ([4], [4]), ([4], [5])]
    found = spark.createDataFrame(rows, "a array<long>, b array<long>").select("a", "b", syncmers.likeness(F.col("a"), F.col("b")).alias("x"))
    for r in found.collect():
        assert math.isclose(r.x, 2 * (Counter(r.a) & Counter(r.b)).total() / (len(r.a) + len(r.b)))


@pytest.mark.parametrize("n", [60, 61, 900])
def test_quota_is_met_as_well_by_many_documents(spark, monkeypatch, n):
    monkeypatch.setattr(mixing, "POOL", 60)
    rows = [(i, ["a"], 2 ** (i % 10)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    wanted = sum(z for *_, z in rows) // 2 + 137
    for seed in range(4):
        got = mixing.plan(docs, {"a": wanted}, seed=seed).copies(docs).collect()
        missed = wanted - sum(r.size * r.copies for r in got)
        assert 0 <= missed < 32 and {r.copies for r in got} == {0, 1}
        if n <= 61:  # all documents are in the pool, so each left out was too long for the rest
            assert missed < min(r.size for r in got if not r.copies)


def test_tokens_of_many_texts_name_each_word_once():
    texts = [None, "", " ", "  A b\tC\x0b\x0c\r\n d ", "É x\u00a0Y", "x\x1cy\x85w\x00q a A", "\n", "a" * 9, None]
    for some in (texts, texts[3:4], texts[:1], []):
        tokens, wanted = neural.Tokens.of(pa.array(some, pa.string())), [neural.words_of(t) for t in some]
        assert [tokens.words[i] for i in tokens.own] == [w for words in wanted for w in words]
        assert tokens.starts.tolist() == [sum(map(len, wanted[:i])) for i in range(len(some))]
        assert len(set(tokens.words)) == len(tokens.words)


@pytest.mark.parametrize("frequent", [4, 1000])
def test_scores_equal_a_direct_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(neural, "FREQUENT", frequent)
    texts = ["The cat saw a dog", "the dog saw THE cat", None, "", "a b c d e f g a", "the cat " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = neural.learn(docs)
    v, w = model.vocabulary, model.weights
    count = Counter(word for t in texts for word in neural.words_of(t))
    total, types = sum(count.values()), len(count)

    def unit_of(word):
        return int(v.numbers([word])[1][0])

    def softmax(x):
        return np.exp(x) / np.exp(x).sum()

    grouped = {int(u) for u in v.first[1:] - 1}  # units that stand for rarer words
    members = {u: sum(n + 1 for word, n in count.items() if unit_of(word) == u) + 1 for u in grouped}

    def probability(before, word):
        context = np.append(w.one[unit_of(before[1])] + w.two[unit_of(before[0])], 1).astype(float)
        unit = unit_of(word)
        c = int(np.searchsorted(v.first, unit, "right")) - 1
        p = softmax(w.out[v.first[-1] :] @ context)[c] * softmax(w.out[v.first[c] : v.first[c + 1]] @ context)[unit - v.first[c]]
        return p * (count[word] + 1) / members[unit] if unit in grouped else p

    # All words and one unseen word of each class share a probability of 1.
    for before in ((neural.END, neural.END), (b"the", b"cat"), (b"new", b"a")):
        known = sum(probability(before, word) for word in count)
        context = np.append(w.one[unit_of(before[1])] + w.two[unit_of(before[0])], 1).astype(float)
        classes = softmax(w.out[v.first[-1] :] @ context)
        unseen = sum(classes[c] * softmax(w.out[v.first[c] : v.first[c + 1]] @ context)[-1] / members[int(v.first[c + 1]) - 1] for c in range(len(classes)))
        assert math.isclose(known + unseen, 1, rel_tol=1e-5)
    new = spark.createDataFrame([(1, "the new cat"), (1, "the new cat"), (2, None), (3, "the cat " * 40000)], "doc_id long, text string")
    for r in neural.score(new, model).collect():
        words = neural.words_of({1: "the new cat", 2: None, 3: "the cat " * 40000}[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(x in count for x in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[x] + 1) / (total + types + 1)) for x in words), rel_tol=1e-9)
        if r.doc_id < 3:
            before = [neural.END, neural.END, *words]
            assert math.isclose(r.score, sum(math.log10(probability(before[i : i + 2], x)) for i, x in enumerate(words)), rel_tol=1e-4)


def test_word_counts_of_odd_and_repeated_texts(spark):
    texts = [None, "", " \t ", "A b\na", "a b a", "a b a", "É é\u00a0x", "b" * 70]
    counted = neural._count_words(spark.createDataFrame([(t,) for t in texts], "text string"), "text").collect()
    assert {bytes(r.word): r["count"] for r in counted} == Counter(w for t in texts for w in neural.words_of(t))
    assert neural._count_words(spark.createDataFrame([], "text string"), "text").count() == 0


def test_a_training_step_equals_a_direct_computation():
    draw, first = np.random.default_rng(0), np.array([0, 3, 5, 9])  # no token has a unit of the second class
    start = [draw.normal(0, 0.3, (n, neural.VECTOR + more)).astype(np.float32) for n, more in ((9, 0), (9, 0), (12, 1))]
    two, one, unit = draw.integers(0, 8, 40), draw.integers(1, 9, 40), draw.choice([0, 1, 2, 5, 8], 40)
    steps = [np.zeros(w.shape) for w in start]
    for t, o, u in zip(two, one, unit, strict=True):
        context, c = np.append(start[0][o] + start[1][t], 1.0), int(np.searchsorted(first, u, "right")) - 1
        for own, others in ((9 + c, range(9, 12)), (u, range(first[c], first[c + 1]))):
            for i in others:
                chance = 1 / (1 + np.exp(-start[2][i] @ context))
                error = 2 * chance - 1 if i == own else chance  # once as itself, once as noise
                steps[2][i] += error * context
                steps[0][o] += error * start[2][i][:-1]
                steps[1][t] += error * start[2][i][:-1]
    weights = neural.Weights(*(w.copy() for w in start))
    neural.train(weights, first, iter([(two, one, unit)]))
    for got, was, step in zip((weights.one, weights.two, weights.out), start, steps, strict=True):
        assert np.allclose(got, was - neural.RATE * step / np.sqrt(1 + step**2), atol=1e-5)
    assert (weights.out[3:5] == start[2][3:5]).all() and (weights.one[0] == start[0][0]).all()


def test_shares_are_computed_without_a_second_table_of_scores():
    draw = np.random.default_rng(0)
    scores, own = draw.normal(0, 2, (20000, 100)).astype(np.float32), draw.integers(0, 100, 20000)
    tracemalloc.start()
    found = neural._log_shares(scores, own)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < scores.nbytes / 2
    exact = scores.astype(float)
    assert np.allclose(found, exact[np.arange(20000), own] - np.log(np.exp(exact).sum(1)), atol=1e-5)
    scores[::3000] += 200  # exponentials beyond the range of these numbers
    assert np.allclose(neural._log_shares(scores, own), found, atol=1e-4)


def test_words_are_predicted_from_those_before(spark):
    draw = random.Random(1)
    after = {f"w{i}": [f"w{(7 * i + k) % 50}" for k in (1, 2)] for i in range(50)}

    def text():
        words = ["w0"]
        for _ in range(99):
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    scored = neural.score(docs.where("doc_id % 4 = 0"), neural.learn(docs.where("doc_id % 4 > 0"))).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Each word has two followers, so the best score is near log10(1 / 2), against 1 / 50 by counts.
    assert scored[0] / scored[2] > -0.6 and scored[1] / scored[2] < -1.4


def test_scores_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = neural.learn(none)
    assert neural.score(none, model).count() == 0
    row = neural.score(spark.createDataFrame([(1, "a word")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


def test_pipeline_handles_odd_and_clashing_columns(spark):
    import corpus_pipeline

    draw = random.Random(5)
    text = lambda: " ".join("".join(draw.choice("aeiourstln") for _ in range(draw.randrange(2, 8))) for _ in range(60))
    rows = [(i, text(), "en", f"s{i % 3}", 0, "kept") for i in range(20)]
    rows += [(20, None, "en", None, 0, None), (21, "12 34", None, "s1", 0, "x"), rows[0], (22, rows[1][1], "en", "s2", 0, "copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"], name
        assert {r.doc_id for r in docs.collect()} <= set(range(23))
        if name == "near duplicates":
            assert sorted(r.doc_id for r in docs.collect()) == list(range(20))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").agg(F.min("lossless")).first()[0]

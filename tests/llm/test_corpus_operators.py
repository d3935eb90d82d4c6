"""The corpus operators against brute force, on small corpora that the tests build."""

from __future__ import annotations

import itertools
import random
import tracemalloc
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.llm import (contamination, fingerprints, language, language_model, mixture, near_duplicates, personal_data, quality,
                           repeated_passages, toxicity)
from reelframe.llm import text as T

SCHEMA = "doc_id long, text string, source string, key_a string, spans string"


def corpus() -> list[tuple]:
    """Made-up texts for the tests: nulls, empties, repeats, near copies, one very long text, one of a single letter."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, shared = prose(120), prose(60)
    texts = [base, base, base + " more words", prose(50) + " " + shared, shared + " " + prose(40), None, "", " \n\t ", "one", "a" * 450,
             prose(30_000), "Écrire à tous. " + prose(20), prose(80), prose(80)]
    return [(i, t, ("a", "b", None)[i % 3], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty, rows):
    width, texts = 200, [(t or "").encode() for _, t, *_ in rows + rows[:1]]
    seen = Counter(t[p:p + width] for t in texts for p in range(len(t) - width + 1))
    expected = {}
    for (doc_id, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - width + 1):
            if seen[text[p:p + width]] > 1:
                gone[p:p + width] = True
        expected[doc_id] = bytes(np.frombuffer(text, np.uint8)[~gone])
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: bytes(r.kept_bytes) for r in got} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicates(docs, empty, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets, group = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for b in sets:
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[b] = min(group[b], group[a])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_personal_data(spark, empty):
    # Addresses and numbers are made up for the test.
    texts = ["Write to jo@mail.example.com.", "at 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +1 (555) 010-0199 now", "9" * 5000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean == {0: "Write to [EMAIL].", 1: "at [IP] or 10.0.0.256", 2: "card [CARD], not 4111 1111 1111 1112",
                     3: "call [PHONE] now", 4: "9" * 5000, 5: None, 6: ""}
    assert personal_data.redact(empty).count() == 0


def test_contexts_lead_to_unseen_identifiers(spark):
    # Made-up numbers: the context "account number" introduces many seeds and one irregular identifier.
    seeds = [("account number", i, 2) for i in range(20)] + [("account number", 99, None), ("in version", 50, None)]
    found = personal_data.trusted_contexts(spark.createDataFrame(seeds, "context string, instance long, rank int")).collect()
    assert [(r.context, r["rank"]) for r in found] == [("account number", 2)]


def test_found_identifiers_support_new_contexts(spark):
    # Made-up numbers: "booking code" introduces only what "account number" led to, and one number more.
    rows = [("account number", i, 2) for i in range(60)] + [("account number", i, None) for i in range(100, 104)]
    rows += [("booking code", i, None) for i in range(100, 105)] + [("page", 1, 2)] + [("page", i, None) for i in range(200, 240)]
    found = personal_data.trusted_contexts(spark.createDataFrame(rows, "context string, instance long, rank int")).collect()
    assert sorted((r.context, r["rank"]) for r in found) == [("account number", 2), ("booking code", 2)]


def test_contexts_in_contact_lists(spark):
    # Made-up numbers: regular ones after "Phone:" and "Fax", and one of irregular form after each.
    texts = [f"Phone: +1 555 010 {k} Fax +1 555 020 {k}" for k in range(1000, 1040)] + ["Phone: 555 0177 Fax 555 0188", "Room 555 0199"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == clean[40] == "Phone: [PHONE] Fax [PHONE]" and clean[41] == texts[41]


def test_contamination(spark, docs, empty, rows):
    long_item = " ".join(rows[3][1].split()[10:25])
    items = spark.createDataFrame([(1, long_item.upper()), (2, "one"), (3, None), (4, "!!")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.benchmark_items) for r in contamination.benchmark_hits(docs, items).collect()}
    assert got[3] == (15, ["1"]) and got[8] == (1, ["2"])
    assert {i for i, (n, _) in got.items() if n} == {3, 8}
    assert contamination.benchmark_hits(empty, items).count() == 0
    assert contamination.benchmark_hits(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_fingerprints(docs, empty, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert got[13].edited == rows[13][1][:len(rows[13][1]) - len(rows[13][1]) // 2] + rows[12][1][:len(rows[13][1]) // 2]
    assert got[1].near_next == 1.0 and got[13].near_next < 0.1
    assert fingerprints.compare_with_next(empty).count() == 0
    pairs = {(r.a, r.b) for r in fingerprints.similar_texts(docs).collect()}
    assert {(0, 1), (0, 2)} <= pairs and all(b in (1, 2) for _, b in pairs)


def test_neighbours_across_many_parts(spark):
    """Parts are read as streams, not held as whole groups; ids that repeat or lack meet the same neighbours as in one sorted list."""
    rng = random.Random(6)  # made-up texts
    rows = [(rng.choice([None, *range(60)]), " ".join(str(rng.randrange(99)) for _ in range(rng.randrange(60)))) for _ in range(100)]
    compared = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), part_bytes=500)
    order = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]), reverse=True)
    expected = [(i, a[:len(a) - len(a) // 2] + b[:len(a) // 2]) for (i, a), (_, b) in zip(order, order[1:] + order[:1])]
    assert sorted(((r.doc_id, r.edited) for r in compared.collect()), key=repr) == sorted(expected, key=repr)
    assert "FlatMapGroupsInArrow" not in compared._jdf.queryExecution().toString()


def test_similar_texts_are_all_linked(spark):
    # Made-up texts: 200 families of three edited copies; the first is edited more than the others.
    rng, texts = random.Random(7), []
    for _ in range(200):
        base = [str(rng.randrange(10**6)) for _ in range(200)]
        for edits in (5, 2, 2):
            copy = list(base)
            for at in rng.sample(range(200), edits):
                copy[at] = str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for t in texts]
    near = {(a, b) for b in range(len(sets)) for a in range(b - b % 3, b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    got = {(r.a, r.b) for r in fingerprints.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    group = list(range(len(texts)))
    for a, b in sorted(got):
        group = [group[a] if g == group[b] else g for g in group]
    assert len(near) > 50 and got <= near
    assert [(a, b) for a, b in near if group[a] != group[b]] == []


def test_mixture(docs, empty):
    mix = mixture.Mixture(docs, share=1.5, block_words=16, shard_slots=64)
    taken = mix.words_taken().collect()
    assert len(taken) == docs.count() and all(r.taken <= 2 * r["size"] for r in taken)
    assert sum(r.taken for r in taken) == sum(len(r.text.split(" ")) for r in mix.blocks().collect())
    assert mixture.Mixture(empty).words_taken().count() == 0 and mixture.Mixture(empty).blocks().count() == 0
    assert mixture.capped_targets([100, 100], [3.0, 1.0], 300, 2.0) == [200.0, 100.0]
    n = np.full(1000, 1000)
    assert sorted(mixture.permuted(np.arange(1000), n, np.full(1000, 7, np.uint64))) == list(range(1000))


def test_languages(spark, docs, empty):
    marked = spark.createDataFrame([("xx", "kato mako tako " * 9), ("yy", "wirsch schlirp irsch " * 9), (None, "zz")], "lang string, text string")
    known = language.learn_prototypes(marked)
    texts = spark.createDataFrame([(1, "tako kato"), (2, "Schlirp!"), (3, None), (4, "12 34")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(texts, known).collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und"}
    assert language.identify_language(empty, known).count() == 0
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def broadcast_steps(df) -> list[str]:
    """The part of the physical plan below each broadcast."""
    lines, found = df._jdf.queryExecution().executedPlan().toString().splitlines(), []
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: depth(x) > depth(line), lines[i + 1:])
            found.append("\n".join(below))
    return found


def test_slots_of_a_mixture_are_never_broadcast(docs):
    """There is about one slot for each block of words, so they grow with the corpus."""
    mix = mixture.Mixture(docs)
    for df in (mix.words_taken(), mix.blocks()):
        assert "MapInPandas" in df._jdf.queryExecution().executedPlan().toString()
        assert not any("MapInPandas" in steps for steps in broadcast_steps(df))


def test_language_of_a_text_with_very_many_letters():
    """Hundreds of thousands of different trigrams: the sum of their vectors, in bounded memory."""
    rng = np.random.default_rng(3)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 200_000)))
    owner, index, grams, _ = language.trigrams([text, "abc"])
    assert len(grams) > 190_000
    tracemalloc.start()
    sums = language.bundle(owner, 2, index, grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20
    few = np.flatnonzero(owner == 1)
    assert (sums[1] == sum(grams.vectors(i, i + 1)[0] for i in index[few])).all()


def test_quality_and_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up examples: bad texts shout or repeat, toxic ones hold the words "grumpf" or "zorgl".
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randint(2, 7)))
    rows = []
    for i in range(600):
        words, bad, toxic = [word() for _ in range(60)], i % 4 == 0, i % 5 == 0
        if toxic:
            words[7] = words[30] = "grumpf" if i % 2 else "zorgl"
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + ".", int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    learn, held_out = table.filter("doc_id < 400"), table.filter("doc_id >= 400")
    scored = quality.score_quality(held_out, quality.learn_quality(learn.withColumnRenamed("good", "label"))).collect()
    assert np.mean([(r.quality_score >= quality.THRESHOLD) == r.good for r in scored]) > 0.97
    model = toxicity.learn_toxicity(learn.withColumnRenamed("toxic", "label"))
    scored = toxicity.score_toxicity(held_out, model).collect()
    assert np.mean([(r.toxicity >= toxicity.THRESHOLD) == r.toxic for r in scored]) > 0.97
    nobody = table.limit(0)
    for scores in (toxicity.score_toxicity(docs, toxicity.learn_toxicity(nobody.withColumnRenamed("toxic", "label"))),
                   quality.score_quality(docs, quality.learn_quality(nobody.withColumnRenamed("good", "label")))):
        assert scores.count() == docs.count()


def test_quality_is_learned_from_every_label(spark, monkeypatch):
    # Made-up examples: bad texts shout.
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices("aeiounrst", k=5)) for _ in range(20)), i % 3 > 0) for i in range(1200)]
    docs = spark.createDataFrame([(i, t if good else t.upper()) for i, t, good in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows], "doc_id long, quality int")
    examples = T.labelled_examples(docs, labels, "quality", F.lit(True))
    assert examples.count() == len(rows)
    sizes, average = [], np.average
    monkeypatch.setattr(np, "average", lambda x, axis=None, weights=None: sizes.append(weights) or average(x, axis, weights))
    model = quality.learn_quality(examples, part_examples=300)
    assert len(sizes[0]) == 4 and sum(sizes[0]) == len(rows)
    assert all((r.quality_score >= quality.THRESHOLD) == (r.doc_id % 3 > 0) for r in quality.score_quality(docs, model).collect())


def test_nearest_examples_are_exact(spark):
    """Block bounds skip no neighbour, and texts without a telling word find theirs over all words."""
    # Made-up examples: every fifth is toxic and holds "grumpf"; all share frequent words.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=40) + ["grumpf"] * (i % 5 == 0)) for i in range(1500)]
    examples = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(examples)
    held = Counter(w for t in texts for w in set(t.split()))

    def vector(text, words):
        v = {w: np.log1p(n) * np.log((1 + len(texts)) / held[w]) for w, n in Counter(text.split()).items() if w in words}
        norm = np.sqrt(sum(x * x for x in v.values()))
        return {w: x / norm for w, x in v.items()}

    vectors = [vector(t, held) for t in texts]
    for text in ("w3 w90 w250 w7", texts[1], texts[2] + " unknown", "w0", "w399 w398 w0 w1 w2"):
        own = vector(text, held)
        expected = sorted((sum(x * v.get(w, 0) for w, x in own.items()) for v in vectors), reverse=True)[:toxicity.NEIGHBOURS]
        hashes, counts = T.words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), T.PUNCTUATION)
        _, words, times = toxicity.word_counts(hashes, np.zeros(len(hashes), int), model.indexes[1].vocabulary)
        cosines, near = model.indexes[1].nearest(words, times)
        assert np.allclose(cosines, [x for x in expected if x > 0], atol=1e-5)
    rows = [(1, texts[1]), (2, "GRUMPF!"), (3, None), (4, "nothing known")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1].toxicity_evidence[0] == 1 and got[1].toxicity < toxicity.THRESHOLD < got[2].toxicity
    assert got[3].toxicity_evidence == got[4].toxicity_evidence == [] and got[3].toxicity == got[4].toxicity < toxicity.THRESHOLD


def test_frequent_words_are_compared_for_near_examples_only():
    # 20,000 examples hold about half of 40 frequent words each, and up to three of 100 rarer ones.
    rng, n = np.random.default_rng(3), 20_000
    times = np.zeros((n, 140), np.int64)
    times[:, :40] = rng.integers(0, 2, (n, 40)) * rng.integers(1, 4, (n, 40))
    times[np.repeat(np.arange(n), 3), rng.integers(40, 140, 3 * n)] = 2
    owner, word = np.nonzero(times)
    index = toxicity.Neighbours(np.arange(140, dtype=np.uint64), np.arange(n), np.zeros(n), owner, word, times[owner, word])
    idf = np.log((1 + n) / (times > 0).sum(axis=0))
    vectors = np.log1p(times) * idf
    expected = np.sort(vectors @ vectors[7] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[7]))[::-1][:toxicity.NEIGHBOURS]
    words = np.flatnonzero(times[7])
    tracemalloc.start()
    cosines, near = index.nearest(words, times[7][words])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(cosines, expected, atol=1e-5) and index.ids[near[0]] == 7
    assert peak < 2 << 20


def test_language_model(spark, docs, empty):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") != 12).collect()}
    assert got[12].held_out and not got[13].held_out and got[5].n_tokens == 1
    assert all(r.score < 0 for r in got.values()) and got[0].score > got[0].base_score
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).count() == docs.count()

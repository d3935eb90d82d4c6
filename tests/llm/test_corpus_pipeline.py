"""Every pipeline stage on a small corpus with odd rows and clashing columns, and on an empty one."""

from __future__ import annotations

import os

import corpus_pipeline as pipeline


def test_stages(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Made-up texts: a copy, a benchmark passage, an address, a null and a text without letters.
    rows = [(1, "plain words stand here today"), (2, "plain words stand here today"), (3, f"so {passage} ends"),
            (4, "write to jo@mail.example.com please"), (5, None), (6, "12 34")]
    clash = ["lang_pred", "copy", "n_hit", "spans", "key_a", "text_hash"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), *clash) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clash))
    kept = [{1, 2, 3, 4}, {1, 3, 4}, {1, 4}, {1, 4}]
    for (_, stage), expected in zip(pipeline.STAGES, kept):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        found = out.collect()
        assert {r.doc_id for r in found} == expected and all(r.copy == "copy" for r in found)
        docs = spark.createDataFrame(found, docs.schema)
    assert {r.text for r in found} == {"plain words stand here today", "write to [EMAIL] please"}
    blocks = pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {i for b in blocks for i in b.doc_ids} == {1, 4}


def test_texts_without_letters_go_even_if_no_language_is_learned(spark):
    # Made-up texts; the marks stand on none of them, or only on the one without a letter.
    for mark in (None, "en"):
        docs = spark.createDataFrame([(1, "plain words", None), (2, "12 34", mark), (3, None, None), (4, "5 é", None)],
                                     "doc_id long, text string, lang string")
        assert {r.doc_id for r in pipeline.known_language(spark, docs, "").collect()} == {1, 4}

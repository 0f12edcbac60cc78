"""Stages of the corpus pipeline on made-up rows."""

import corpus_pipeline


def test_near_copies_go_but_no_other_text_is_lost(spark):
    song, other = " ".join(f"river{i}" for i in range(50)), " ".join(f"stone{i}" for i in range(50))
    rows = [(1, song), (2, song), (2, other), (3, song), (3, song), (None, song), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component_id", "'x' AS fingerprint")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, song), (2, song), (2, other), (None, song), (4, None)}
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0

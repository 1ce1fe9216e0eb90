"""Stages of the corpus pipeline on odd tables. All texts are made up for the tests."""

import corpus_pipeline


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = (" ".join(f"{word}{n}" for n in range(60)) for word in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (2, two), (2, one + " more"), (3, three), (4, None), (4, None), (5, two)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda row: row[0]) == [(1, one), (2, two), (3, three), (4, None)]

"""Language identification: the chain against sums over logarithms, and held-out accuracy. Short texts are made up."""

import os

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import language_id


def summed(values, axis):
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def test_chain_equals_step_by_step_passes():
    pick = np.random.default_rng(1)
    for _ in range(60):
        lengths = pick.integers(1, 30, pick.integers(1, 6))
        scores = pick.normal(size=(lengths.sum(), 3)) * pick.choice([1, 10])
        switch = pick.normal(size=(3, 3)) * 3
        chain = language_id.Chain(scores, lengths, switch)
        chances, pairs, at = chain.word_chances(), np.zeros((3, 3)), 0
        for length in lengths:
            own = scores[at : at + length]
            forward, backward = [own[0]], [np.zeros(3)]
            for n in range(1, length):
                forward.append(summed(forward[-1][:, None] + switch, 0) + own[n])
                backward.append(summed(switch + own[length - n] + backward[-1], 1))
            backward = backward[::-1]
            both = np.exp(np.array(forward) + backward - summed(forward[-1], 0))
            assert np.allclose(both, chances[at : at + length], atol=1e-6)
            for n in range(1, length):
                joint = forward[n - 1][:, None] + switch + own[n] + backward[n]
                pairs += np.exp(joint - joint.max()) / np.exp(joint - joint.max()).sum()
            at += length
        assert np.allclose(pairs, chain.expected_pairs(), atol=1e-4)


def test_held_out_accuracy_and_switches(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, data_dir)
    assert found.count() == documents.count()
    held_out = found.where("held_out").join(documents, "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    english, german = "the cat and the dog with this thing of that", "der hund und die katze ist nicht auf dem dach"
    rows = [(n, (english, german)[n % 2], ("en", "de")[n % 2]) for n in range(40)]
    rows += [(40, None, "en"), (41, "the", None), (None, "der", "en"), (3, german, "de")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(texts)
    odd = [None, "", "12 ½ !_", f"{english} {german}", english * 5_000, german, german]
    df = spark.createDataFrame([(n, x, "?") for n, x in enumerate(odd)], "doc_id bigint, text string, lang_pred string")
    found = {row.doc_id: row for row in language_id.identify_languages(df, model).collect()}
    assert [found[n].lang_pred for n in (0, 1, 2, 4, 5, 6)] == ["und", "und", "und", "en", "de", "de"]
    assert found[0].score == 0 and found[5].score > 0.9
    passages = {row.doc_id: row.passages for row in language_id.label_passages(df, model).collect()}
    assert [x.lang for x in passages[3]] == ["en", "de"] and passages[3][1].words == german.split() and passages[2] == []
    nothing = language_id.fit_languages(texts.limit(0))
    assert {row.lang_pred for row in language_id.identify_languages(df, nothing).collect()} == {"und"}
    assert language_id.identify_languages(df.limit(0), model).count() == 0

"""Periodic runs against a brute-force version. All texts are made up for the tests."""

import random

import numpy as np

from tickwise.llm.periodic_runs import collapse_runs, find_runs, run_digests, text_runs
from tickwise.llm.ranges import RangeMinimum


def brute_force(words, min_exponent, min_words):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(min_words, min_exponent * period):
                found.setdefault((at, length), period)  # multiples of a period come later
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    pick = random.Random(5)
    for _ in range(800):
        letters, texts = pick.choice([1, 2, 2, 3, 5]), []
        for _ in range(pick.randint(1, 5)):
            words = []
            for _ in range(pick.randint(0, 6)):
                words += [pick.randrange(letters) for _ in range(pick.randint(1, 5))] * pick.randint(1, 7)
            texts.append(words)
        for limits in ((4, 6), (2, 2), (3, 1)):
            assert find_runs(texts, *limits) == [brute_force(x, *limits) for x in texts]


def test_range_minimum_equals_brute_force():
    pick = np.random.default_rng(2)
    for size in (1, 2, 7, 33):
        values = pick.integers(0, 4, size)
        table = RangeMinimum(values)
        for at in range(size + 1):
            for bound in range(5):
                end = next((i for i in range(at, size) if values[i] < bound), size)
                start = next((i + 1 for i in reversed(range(at)) if values[i] < bound), 0)
                assert table.end_of(np.array([at]), np.array([bound]))[0] == end
                assert table.start_of(np.array([at]), np.array([bound]))[0] == start
            for end in range(at + 1, size + 1):
                assert table.minimum(np.array([at]), np.array([end]))[0] == values[at:end].min()


def test_long_text_that_repeats_one_word():
    found = text_runs([b"ha " * 300_000])[0]
    assert found.runs == [(0, 300_000, 1)] and found.collapsed() == b"ha"


def test_columns_for_odd_rows(spark):
    texts = [None, "", " \t", "a b a b a b a b c", "a b a b a b a b c", "x\xa0y " * 6]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "7 as runs", "8 as N_RUNS")
    rows = {row.doc_id: row for row in collapse_runs(df).collect()}
    assert [rows[n].collapsed for n in range(6)] == ["", "", "", "a b c", "a b c", "x\xa0y"]
    assert [tuple(x) for x in rows[3].runs] == [(0, 8, 2)] and tuple(rows[3].strongest) == (0, 8, 2)
    assert rows[0].strongest is None and rows[0].runs == [] and rows[0].N_RUNS == 8
    digests = {row.doc_id: row for row in run_digests(df).collect()}
    assert [digests[n].n_runs for n in range(6)] == [0, 0, 0, 1, 1, 1]
    assert digests[3].exponent_milli == 4000 and digests[0].start is None and digests[0].runs == 7
    assert run_digests(df.limit(0)).count() == 0

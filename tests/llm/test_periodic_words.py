"""Runs of repeated words compared with a version that tries every period at every place."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.llm.periodic_words import collapse, collapse_runs, run_report, runs_of


def plain_runs(words, least=6, rounds=4):
    """Every maximal stretch, period by period; a stretch keeps its smallest period only."""
    found = {}
    for period in range(1, len(words) // rounds + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, rounds * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)), max_size=8),
       st.sampled_from([(6, 4), (2, 2), (5, 3)]))
def test_runs_equal_trying_every_period(parts, limits):
    words = [w for part, times in parts for w in part * times]
    assert (runs_of(np.array(words, np.int64), *limits) if words else []) == plain_runs(words, *limits)


def test_long_runs_and_nested_ones():
    draw = np.random.default_rng(1)
    period = [*draw.integers(0, 50, 700).tolist(), *[99] * 9, *[7, 8] * 6]
    words = [*range(100, 160), *(period * 5)[:-3], *range(200, 230), *[5] * 20_000, 6, 5]
    assert runs_of(np.array(words)) == plain_runs_of_long(words)


def plain_runs_of_long(words):
    """Like plain_runs, with one array comparison for each period."""
    array, found = np.array(words), {}
    for period in range(1, len(words) // 4 + 1):
        same = np.flatnonzero(np.diff(np.concatenate([[0], array[period:] == array[:-period], [0]])))
        for first, last in same.reshape(-1, 2).tolist():
            if last + period - first >= max(6, 4 * period):
                found.setdefault((first, last + period), period)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_texts_are_told_apart():
    texts = [b"go go go", b"go go go", None, b"", b" \t\n", "a\u00a0b ".encode() * 6 + b"end", b"so it so it so it so it so ends"]
    found = collapse(texts)
    assert [f[0] for f in found] == [3, 3, 0, 0, 0, 7, 10]
    assert [[tuple(r.values()) for r in f[1]] for f in found] == [[], [], [], [], [], [(0, 6, 1)], [(0, 9, 2)]]
    assert found[5][2] == "a\u00a0b end".encode() and found[6][2] == b"so it ends"


def test_report_and_odd_rows(spark, odd_documents):
    report = {r.doc_id: r for r in run_report(odd_documents.where("doc_id <> 6")).collect()}
    empty = sha256(b"").hexdigest()
    for key in (2, 3, 4):
        assert tuple(report[key]) == (key, 0, None, None, None, None, empty, empty)
    assert tuple(report[5]) == (5, 1, 0, 20_000, 1, 20_000_000, sha256(b"0,20000,1\n").hexdigest(), sha256(b"word end").hexdigest())
    found = collapse_runs(odd_documents)
    assert found.count() == odd_documents.count() and found.select("row.*").columns == odd_documents.columns
    assert collapse_runs(odd_documents.where("false")).count() == 0


def test_longest_run_ties(spark):
    docs = spark.createDataFrame([(1, "x " + "b " * 6 + "y " + "a " * 6), (2, "a b " * 4 + "c c " * 4)], "doc_id long, text string")
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).orderBy("doc_id").collect()] == [
        (2, 1, 6, 1, 6000), (2, 0, 8, 2, 4000)]

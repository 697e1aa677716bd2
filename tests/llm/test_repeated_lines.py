"""Repeated lines against a plain walk through the documents in order."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gridpanel.llm import repeated_lines as rep


def walk(rows, ends=rep.UNIT_END, min_characters=rep.MIN_CHARACTERS):
    """Marks every character of a repeated unit, then cuts the marked stretches that hold enough."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if text is None:
            out.append((i, None, []))
            continue
        units, at = [], 0
        for end in [*(m.end() for m in re.finditer(ends, text)), len(text)]:
            if text[at:end].strip():
                units.append((at, end, " ".join(text[at:end].lower().split())))
                at = end
        runs = [[]]
        for unit in units:
            runs = [*runs[:-1], [*runs[-1], unit]] if unit[2] in seen else [*runs, []]
            seen.add(unit[2])
        cut = [(run[0][0], run[-1][1]) for run in runs if run and sum(len(u[2]) for u in run) >= min_characters]
        out.append((i, "".join(c for k, c in enumerate(text) if not any(a <= k < b for a, b in cut)), cut))
    return out


def test_matches_a_walk_in_order(spark, tmp_path):
    rng = random.Random(6)
    units = [" ".join(rng.choice(["é", "B", "c", "dd"]) for _ in range(rng.choice([2, 5, 6, 60]))) for _ in range(40)] + ["", "  "]
    rows = [(i, "".join(rng.choice([str.upper, str])(rng.choice(units)) + rng.choice(["\n", ". ", "。", "\n\n", " "])
                        for _ in range(rng.randrange(1, 9)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, rows[0][1]), (93, "x y z v w\n" * 3000), (None, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda r: (r[0] is None, r[0] or 0)
    got = rep.documents_without_repeated_lines(spark, str(tmp_path)).collect()
    assert all(r.n_removed == len(r.removed) for r in got)
    assert sorted(((r.doc_id, r.text, [tuple(x) for x in r.removed]) for r in got), key=key) == walk(rows)
    got = rep.remove_repeats(docs, ends="\n", min_characters=1).collect()
    assert sorted(((r.row.doc_id, r.text, [tuple(x) for x in r.removed]) for r in got), key=key) == walk(rows, "\n", 1)


def test_short_lines_and_scripts_without_spaces(spark):
    lines = ["All rights reserved.", "本网站的所有内容均受版权保护", "Yes."]
    docs = spark.createDataFrame([(i, "\n".join([f"Page number {i}", *lines])) for i in range(2)], "doc_id long, text string")
    own = lambda **limits: {r.row.doc_id: r.text for r in rep.remove_repeats(docs, **limits).collect()}
    assert own() == {i: "\n".join([f"Page number {i}", *lines]) for i in range(2)}
    assert own(min_characters=30) == {0: "\n".join(["Page number 0", *lines]), 1: "Page number 1\n"}


def test_a_line_in_most_documents_is_joined_where_it_is(spark):
    line = "This made-up notice stands in nearly every document of the table, and it is long enough to be removed from them."
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Number "), "id", F.lit("\n" + line)).alias("text"))
    found = rep.remove_repeats(docs)
    assert found.where("size(removed) = 0").select("row.doc_id").collect() == [(0,)]
    assert "LeftAnti" in found._jdf.queryExecution().toString()


def test_odd_rows_and_clashing_columns(spark, odd_documents):
    out = rep.without_repeats(odd_documents.withColumnsRenamed({"found": "place", "score": "removed"}))
    assert out.columns == ["doc_id", "text", "place", "row", "removed"] and out.count() == odd_documents.count()
    same = spark.createDataFrame([(1, "one two three four five " * 5)] * 3, "doc_id long, text string")
    assert sorted(r.text for r in rep.without_repeats(same).collect()) == ["", "", "one two three four five " * 5]
    assert rep.without_repeats(odd_documents.limit(0)).count() == 0

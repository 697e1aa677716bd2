"""Temporal joins, point in polygon, CSV round trips, balancing and streaming on rows built here."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from gridpanel.operators import balance
from gridpanel.operators import geo
from gridpanel.sources.csv import read_csv_table, read_csv_with_schema
from gridpanel.sources.rasters import matrix_cells
from gridpanel.sources.sinks import matrix_lines, write_csv, write_matrix_files
from gridpanel.streaming.events import run_cell_month_stream, run_clean_stream
from gridpanel.operators.clean import clean_events


SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]]}
ISLANDS = {"type": "MultiPolygon", "coordinates": [
    [[[20, 0], [22, 0], [22, 2], [20, 2], [20, 0]]], [[[30, 0], [32, 0], [31, 3], [30, 0]]]]}
ENCLAVE = {"type": "Polygon", "coordinates": [[[4.5, 4.5], [5.5, 4.5], [5.5, 5.5], [4.5, 5.5], [4.5, 4.5]]]}


def test_points_in_polygons_with_holes_islands_and_edges(spark):
    outlines = spark.createDataFrame(
        [("AAA", "A", json.dumps(SQUARE_WITH_HOLE)), ("BBB", "B", json.dumps(ISLANDS)), ("CCC", "C", json.dumps(ENCLAVE))],
        "iso_a3_eh string, name string, geometry string")
    pts = spark.createDataFrame(
        [(1.0, 1.0), (5.0, 5.0), (4.2, 5.0), (10.0, 5.0), (0.0, 0.0), (21.0, 1.0), (31.0, 1.0), (25.0, 1.0), (6.0, 5.0)],
        "lon double, lat double")
    got = {(r["lon"], r["lat"]): r["code"] for r in geo.first_container(geo.locate_points(pts, outlines)).collect()}
    assert got == {(1.0, 1.0): "AAA", (5.0, 5.0): "CCC", (21.0, 1.0): "BBB", (31.0, 1.0): "BBB"}
    verts = geo.outline_vertices(outlines).filter("name = 'A'").collect()
    assert len(verts) == 8 and {v["ring_id"] for v in verts} == {0, 1}



def test_many_points_are_located_in_many_small_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(geo, "TASK_POINTS", 10)
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [20, 0], [20, 10], [0, 10], [0, 0]]]})
    outlines = spark.createDataFrame([("AAA", "Square", square)], "iso_a3_eh string, name string, geometry string")
    points = spark.range(400).selectExpr("id % 40 + 0.5D AS lon", "floor(id / 40) + 0.5D AS lat")
    located = geo.locate_points(points, outlines)
    located.explain()
    assert ", 40), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted((r.lon, r.lat) for r in located.collect()) == [(x + 0.5, y + 0.5) for x in range(20) for y in range(10)]


def test_matrix_scan_handles_crlf_missing_and_final_newline(spark):
    files = spark.createDataFrame([("a.csv", "1,,x\r\n2,3,nan\r\n"), ("b.csv", "4,-,5\n6,7,8")],
                                  "file_name string, content string")
    cells = {(r["file_name"], r["grid_r"], r["grid_c"]): (r["raw"], r["value"]) for r in matrix_cells(files).collect()}
    assert len(cells) == 12
    assert cells[("a.csv", 0, 1)] == ("", None) and cells[("a.csv", 1, 2)] == ("nan", None)
    assert cells[("b.csv", 1, 2)] == ("8", 8.0) and cells[("b.csv", 0, 1)] == ("-", None)


def test_matrix_files_round_trip(spark, scratch):
    cells = spark.createDataFrame([("g.csv", r, c, f"{r * 2 + c}.0") for r in range(3) for c in range(2)],
                                  "file_name string, grid_r int, grid_c int, text string")
    out = os.path.join(scratch, "frames")
    assert write_matrix_files(matrix_lines(cells), out) == ["g.csv"]
    assert write_matrix_files(matrix_lines(cells), out) == ["g.csv"]
    with open(os.path.join(out, "g.csv")) as fh:
        assert fh.read() == "0.0,1.0\n2.0,3.0\n4.0,5.0\n"


def test_csv_round_trip_keeps_spaces_and_tokens(spark, scratch):
    rows = [(1, " Private", " ?"), (2, "N/A", "-"), (2, "N/A", "-"), (3, None, ""), (4, "a,b", 'say "hi"')]
    df = spark.createDataFrame(rows, "n bigint, a string, b string")
    out = os.path.join(scratch, "csv")
    write_csv(df, out)
    back = read_csv_with_schema(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_scan_applies_missing_tokens_then_infers_types(spark, scratch):
    path = os.path.join(scratch, "scan.csv")
    with open(path, "w") as fh:
        fh.write("age,work,gain\n39, Private,0\n50,N/A,99999\n38, ?,NA\n")
    df = read_csv_table(spark, path)
    assert dict(df.dtypes) == {"age": "bigint", "work": "string", "gain": "bigint"}
    assert [tuple(r) for r in df.orderBy("age").collect()] == [(38, " ?", None), (39, " Private", 0), (50, None, 99999)]


def test_undersample_gives_equal_classes_and_repeats_for_a_seed(spark):
    rows = [(i, lab) for lab, n in ((0, 20), (1, 8), (2, 6)) for i in range(n)]
    df = spark.createDataFrame(rows, "k int, label int")
    a = balance.undersample(df, ["k", "label"], "label", 42)
    b = balance.undersample(df.repartition(5), ["k", "label"], "label", 42)
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == {0: 6, 1: 6, 2: 6}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_oversample_reaches_majority_with_points_on_segments(spark):
    from gridpanel.operators.neighbors import knn

    rows = [(100 * lab + i, lab, float(i), float(lab)) for lab, n in ((0, 20), (1, 8), (2, 6)) for i in range(n)]
    df = spark.createDataFrame(rows, "k int, label int, a double, b double")
    base, m = balance.oversample_quotas(df, ["k"], "label", 42)
    nb = knn(base, ["k"], ["a", "b"], 5, by=["label"]).select("k", "rank", "nb_k")
    synth = balance.interpolate(base, nb, ["k"], ["a", "b"], "label", 5, 42)
    counts = {r["label"]: r["count"] for r in synth.groupBy("label").count().collect()}
    assert m == 20 and counts == {1: 12, 2: 14}
    for r in synth.collect():
        assert r["b"] == float(r["label"]) and 0.0 <= r["a"] <= 7.0


RAW_SCHEMA = ("id bigint, date_start string, date_end string, latitude double, longitude double, best double, "
              "deaths_civilians double, country string, region string, adm_1 string, side_a string, side_b string, "
              "ingested_at timestamp_ntz")


def _raw_events(spark):
    # Made-up events for the test, with repeats, a late arrival and bad rows.
    base = [
        (1, "2019-01-05", "2019-01-06", 1.0, 2.0, 3.0, 1.0, " X ", "R", None, "a", "b", "2019-01-07 00:00:00"),
        (1, "2019-01-05", "2019-01-06", 1.0, 2.0, 3.0, 1.0, " X ", "R", None, "a", "b", "2019-01-07 00:00:00"),
        (2, "2019-02-30", None, 1.0, 2.0, -1.0, None, "X", "R", None, "a", "b", "2019-03-01 00:00:00"),
        (3, "2015-06-01", None, 95.0, 2.0, 4.0, 0.0, "X", "R", None, "a", "b", "2019-03-02 00:00:00"),
        (4, "2016-06-01", None, 1.0, 2.0, None, -9.0, "X", "R", None, "a", "b", "2021-05-01 00:00:00"),
        (5, "2019-01-20", "2019-01-21", 1.1, 2.1, 7.0, 2.0, "X", "R", None, "a", "b", "2021-05-01 00:00:00"),
        (5, "2019-01-20", "2019-01-21", 1.1, 2.1, 7.0, 2.0, "X", "R", None, "a", "b", "2021-05-01 00:00:00"),
    ]
    return spark.createDataFrame(base, RAW_SCHEMA.replace("ingested_at timestamp_ntz", "ingested_at string")).withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def test_streaming_cleaning_equals_batch_cleaning(spark, scratch):
    raw = _raw_events(spark)
    src = os.path.join(scratch, "arrivals")
    for i, day in enumerate(["2019-01-07", "2019-03-01", "2019-03-02", "2021-05-01"]):
        raw.filter(F.to_date("ingested_at") == day).coalesce(1).write.parquet(f"{src}/part_{i}")
    out = run_clean_stream(spark, f"{src}/*", raw.schema, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    batch = clean_events(raw)
    assert sorted(map(str, out.select(batch.columns).collect())) == sorted(map(str, batch.collect()))
    again = run_clean_stream(spark, f"{src}/*", raw.schema, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert again.count() == batch.count()
    totals = run_cell_month_stream(spark, f"{src}/*", raw.schema, os.path.join(scratch, "t_out"),
                                   os.path.join(scratch, "t_ck"))
    got = sorted((str(r["month"]), r["events"], r["deaths"], r["deaths_civilians"]) for r in totals.collect())
    assert got == [("2016-06-30", 1, 0.0, 0.0), ("2019-01-31", 2, 10.0, 3.0)]


def test_synthetic_rows_do_not_depend_on_how_slots_are_dealt(spark):
    """A rare label's rows seed many synthetic ones; dealing them in short stretches draws the same rows."""
    from gridpanel.operators import balance
    from gridpanel.operators.neighbors import knn

    df = spark.createDataFrame([(i, int(i >= 90), float(i % 7), float(i % 5)) for i in range(93)], "k bigint, label int, a double, b double")
    base, most = balance.oversample_quotas(df, ["k"], "label", 42)
    near = knn(base, ["k"], ["a", "b"], 5, by=["label"])
    short, long = (sorted(tuple(r) for r in balance.interpolate(base, near, ["k"], ["a", "b"], slice_slots=n).collect()) for n in (4, 1000))
    assert most == 90 and len(short) == 87 and short == long

"""Cases where rounding, quoting, lateness or shared values once changed a result; all rows are made up."""

from __future__ import annotations

import datetime
import math

import numpy as np

from gridpanel.operators.scores import mutual_info_knn
from gridpanel.plans import events
from gridpanel.sources.csv import read_csv_text, read_csv_with_schema
from gridpanel.sources.rasters import frame_series, matrix_cells
from gridpanel.sources.sinks import write_csv
from gridpanel.streaming.events import drop_repeats


def test_quoted_text_survives_csv(spark, scratch):
    rows = [(1, 'say "hi", ok'), (2, "two\nlines"), (3, "back\\slash"), (4, ""), (5, None), (6, " x ")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, f"{scratch}/out")
    assert sorted(tuple(r) for r in read_csv_with_schema(spark, f"{scratch}/out", df.schema).collect()) == rows
    with open(f"{scratch}/one.csv", "w") as file:
        file.write('a,b\n"say ""hi"", ok","x\ny"\n')
    assert tuple(read_csv_text(spark, f"{scratch}/one.csv").first()) == ('say "hi", ok', "x\ny")


def test_blank_last_line_and_folder_of_frames(spark):
    files = spark.createDataFrame([("archive/grid_4.csv", "1\n\n"), ("other/grid_5.csv", "2\n")], "file_name string, content string")
    assert matrix_cells(files).where("file_name like 'archive%'").count() == 2
    assert [tuple(r) for r in frame_series(files).orderBy("grid_r").collect()] == [(4, 0, 0, 1.0), (4, 1, 0, None)]


def test_late_rows_stay_and_late_repeats_go(spark, scratch):
    schema = "id long, note string, other string, ingested_at timestamp_ntz"
    new, old = datetime.datetime(2024, 6, 1), datetime.datetime(2023, 1, 1)
    batches = [[(1, None, "x", new)], [(2, "a", None, old), (1, "x", None, new)], [(1, None, "x", new), (3, "b", None, old)]]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{k}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    run = drop_repeats(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True)
    run.start(f"{scratch}/out").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r.id, r.note or "", r.other or "") for r in got) == [(1, "", "x"), (1, "x", ""), (2, "a", ""), (3, "b", "")]


def test_mutual_information_of_equal_independent_and_small(spark):
    rng = np.random.default_rng(3)
    y = np.repeat(np.arange(4), 250)
    rows = [(float(c), float(rng.integers(5)), float(c * 10 + rng.normal()), int(c), 1) for c in y] + [(9.0, 1.0, 90.0, 9, 1), (9.0, 2.0, 91.0, 9, 1)]
    df = spark.createDataFrame(rows, "same double, free double, near double, y int, rows long")
    got = {r.feature: r.mi for r in mutual_info_knn(df, ["same", "free", "near"], "y").collect()}
    assert abs(got["same"] - math.log(4)) < 0.05 and abs(got["near"] - math.log(4)) < 0.05 and got["free"] < 0.05


def test_deadliest_cell_months_are_the_largest_totals(spark, sf001):
    got = events.deadliest_cell_months(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 11)) and 0 < sum(r.share for r in got) < 1
    assert [r.deaths for r in got] == sorted((r.deaths for r in got), reverse=True)
    totals = events.cell_month_severity(spark, sf001).where(f"deaths > {got[-1].deaths}").count()
    assert totals <= 9

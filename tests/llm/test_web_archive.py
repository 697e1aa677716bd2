"""Archives read back hold every page, with shared payloads stored once."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

from gridpanel.llm import web_archive as wa

PAGES = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (9, "http://b/ x\r\ny", "<p>é</p>"), (3, None, None),
         (4, "http://c", ""), (5, "http://c", "x" * 300_000), (6, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (None, "n", "alone")]


def expected(pages):
    top = {}
    for i, _, html in pages:
        top[html or ""] = max(top.get(html or "", -1), -1 if i is None else i)
    rows = []
    for i, _, html in pages:
        body, first = (html or "").encode(), top[html or ""]
        revisit = first >= 0 and first != i
        rows.append((i, len(body), b32encode(sha1(body).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(rows, key=str)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = wa.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(PAGES)


def test_files_roll_and_manifest_names_them(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"{i} " * 500) for i in range(60)], "page_id long, url string, html string")
    manifest = wa.write_archives(pages.coalesce(1), f"{tmp_path}/out", file_bytes=3000).collect()
    names = sorted(p.name for p in (tmp_path / "out").glob("*.warc.gz"))
    assert names == sorted(r.name for r in manifest) and len(names) > 5
    assert sum(r.records for r in manifest) == 60 and not list((tmp_path / "out" / "_temporary").iterdir())
    (tmp_path / "out" / "_temporary" / "left-by-a-lost-task").write_bytes(b"half a record")
    back = {r.page_id: r.payload for r in wa.read_archives(spark, f"{tmp_path}/out").collect()}
    assert back == {i: f"{i} ".encode() * 500 for i in range(60)}
    again = wa.write_archives(pages, f"{tmp_path}/again", file_bytes=3000)
    assert again.groupBy().sum("records", "bytes").first()["sum(records)"] == 60


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.write_archives(pages, f"{tmp_path}/none").count() == 0
    assert wa.read_archives(spark, f"{tmp_path}/none").count() == 0

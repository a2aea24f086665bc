"""Pages survive the archives, and records are assembled whichever way they name each other."""

from __future__ import annotations

import hashlib

from marketrecon.llm import warc


def test_pages_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 80
    html = {1: "short", 2: "short", 3: long, 4: long, 9: long, 5: None, 6: "", 7: long + "x", 8: "\r\n\r\n"}
    rows = [(k, f"http://h.example/{k}?q#f" if k % 2 else None, v) for k, v in html.items()]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    for page, text in html.items():
        data = (text or "").encode()
        again = page in (3, 4)
        expected = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 9 if again else None)
        assert got[page] == expected
    assert len(got) == len(html)


def test_repeated_rows_null_ids_and_large_pages(spark, tmp_path):
    big, same = "<p>ö</p>\r\n\r" * 1_500_000, "a" * 2000
    rows = [(1, "u", same)] * 3 + [(1, "v", same), (None, "u", same), (None, None, None), (None, None, None)]
    rows += [(5, "u", "short")] * 2 + [(6, "u", big), (7, None, big + "\r\n")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    table.selectExpr("*", "1 as digest", "2 as row", "3 as copies").write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    sizes = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in got)
    data = [(page or 0, (html or "").encode()) for page, _, html in rows]
    assert sizes == sorted((page, len(d), hashlib.sha1(d).hexdigest()) for page, d in data)
    of_same = sorted((r.record_type, r.page_id or 0, r.refers_to) for r in got if r.payload_bytes == 2000)
    assert of_same == [("response", 1, None), ("revisit", 0, 1)] + [("revisit", 1, 1)] * 3
    assert {r.record_type for r in got if r.payload_bytes != 2000} == {"response"}


def test_empty_table_and_unique_names(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "a" * 2000)] * 2 + [(None, None, None)], "page_id bigint, url string, html string")
    warc.write_archives(table.limit(0), f"{tmp_path}/none")
    assert warc.read_records(spark, f"{tmp_path}/none").count() == 0
    warc.write_archives(table, f"{tmp_path}/some")
    records = warc.read_records(spark, f"{tmp_path}/some")
    assert records.count() == records.select("record_id").distinct().count() == 9


def test_records_name_each_other_either_way(spark):
    kind = "record_id string, type string, concurrent_to array<string>"
    rows = [("a", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["a"]), ("b", "revisit", []), ("z", "request", ["lost"])]
    got = {r.record_id: r for r in warc.assemble(spark.createDataFrame(rows, kind)).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].request.record_id, got["a"].metadata.record_id) == ("q", "m")
    assert got["b"].request is None and got["b"].metadata is None

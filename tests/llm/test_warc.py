import hashlib

from pyspark.sql import functions as F

from irisvec.llm import warc


def test_pages_round_trip(spark, tmp_path):
    big, other = "é" * 500, "x" * 1000
    html = [None, "", "small", "small", big, other, big, big, other + "y", "\r\n\r\n" * 300, "w" * 300_000]
    urls = ["http://a.example/ü?q=100%\r\nX: y", None] + [f"http://b.example/{i}" for i in range(len(html) - 2)]
    rows = [(i, u, h, "clash") for i, (u, h) in enumerate(zip(urls, html))] + [(None, "n", big, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    index = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "warc"))
    assert index.count() == len(rows)
    got = {r.page_id: r for r in warc.read_archives(index, str(tmp_path / "warc")).collect()}
    for page_id, url, text, _ in rows:
        data, row = (text or "").encode(), got[page_id]
        revisit = text == big and page_id != 7
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)


def test_selected_records_only(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"u{i}", str(i) * 50) for i in range(100)], "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "warc"))
    some = warc.read_archives(index.where("page_id % 9 = 0"), str(tmp_path / "warc")).collect()
    assert sorted(r.page_id for r in some) == list(range(0, 100, 9))
    assert warc.read_archives(index.limit(0), str(tmp_path / "warc")).collect() == []
    assert warc.write_archives(warc.mark_revisits(pages.limit(0)), str(tmp_path / "none")).collect() == []


def test_tasks_read_about_equally_many_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 4000)
    pages = spark.createDataFrame([(i, f"u{i}", str(i % 10) * 500) for i in range(100)], "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "warc"))
    records = warc.read_archives(index, str(tmp_path / "warc"))
    sizes = [r.n for r in records.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    total = index.agg(F.sum("length")).first()[0]  # records are compressed
    assert sum(sizes) == 100 and len(sizes) >= total // 4000 > 3 and max(sizes) < 30


def test_near_records_share_a_request():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 10_000_000, 5), ("b", 0, 5), ("b", 5, warc.READ_BYTES)]
    assert list(warc.joined_ranges(places)) == [(0, 2), (2, 3), (3, 4), (4, 5)]
    assert list(warc.joined_ranges([])) == []

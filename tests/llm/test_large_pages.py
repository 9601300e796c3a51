"""Archives of made-up pages of several MB: small files, and every page read back whole."""

import hashlib
import os
import random

from heatsheet.llm import warc


def test_files_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 22)
    draw = random.Random(1)
    noise = lambda n: draw.randbytes(n // 2).hex()  # compresses to half its size
    pages = [(i, "http://a/", noise(n)) for i, n in enumerate([10, 70_000, 3 << 20, 5 << 20, 3 << 20, 1 << 20, 1 << 20, 1 << 20, 60_000, 0])]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    sizes = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")]
    assert max(sizes) < 3 << 20  # the largest page alone
    got = {int(r.record_id): bytes(r.payload) for r in warc.read_archives(spark, path).where("gap IS NULL").collect()}
    assert {i: hashlib.sha1(p).digest() for i, p in got.items()} == {i: hashlib.sha1(html.encode()).digest() for i, _, html in pages}


def test_an_empty_table_gives_no_records(spark, tmp_path):
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0

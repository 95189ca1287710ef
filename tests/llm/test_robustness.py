"""Corpus operators on compressed archives, texts with many identifiers and clashing columns; all data is made up."""

import gzip
import re

import pytest

from gustguard.llm import archives, decontamination, identifiers, quality


@pytest.mark.parametrize("pack", [bytes, lambda record: gzip.compress(record)])
def test_archives_with_each_record_compressed_alone(spark, tmp_path, pack):
    record = lambda i: b"WARC/1.0\r\nWARC-Type: resource\r\nX-Number:%d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (i, i, b"x" * i)
    (tmp_path / "crawl.warc").write_bytes(b"".join(pack(record(i)) for i in range(2500)))
    got = archives.read_warc(spark, str(tmp_path), "*.warc").collect()
    assert sorted((int(r.headers["X-Number"]), len(r.payload)) for r in got) == [(i, i) for i in range(2500)]

    capture = lambda i: b"http://x.example/%d 192.0.2.1 20080430204825 text/html %d\n%b\n" % (i, i, b"y" * i)
    block = b"1 0 test\nfields\n"
    parts = [b"filedesc://t 0.0.0.0 20080430204825 text/plain %d\n%b\n" % (len(block), block), *map(capture, range(40))]
    files = spark.createDataFrame([("a", bytearray(b"".join(map(pack, parts))))], "path string, content binary")
    assert sorted((r.url, len(r.payload)) for r in archives.read_arc(files).collect()) == sorted((f"http://x.example/{i}", i) for i in range(40))


def test_a_text_with_thousands_of_identifiers(spark):
    parts = [f"é user{i}@mail{i % 7}.example.org, 10.{i % 300}.0.1;" for i in range(3000)]
    text = " ".join(parts)
    rows = [(1, text), (1, text), (None, parts[0]), (2, "x" * 100_000)]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    emails = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    addresses = [(1, m.start(), m.end()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if max(map(int, m[0].split("."))) < 256]
    long = [[tuple(s) for s in r.base] for r in found if r.doc_id == 1]
    assert long == [emails + addresses] * 2
    assert sorted(len(r.base) for r in found if r.doc_id != 1) == [0, 2]


def test_filters_keep_columns_with_any_name(spark):
    words = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    extra = "good_id string, good_digest int, found_id int, found_digest int, doc int, digest int, kept int"
    rows = [(1, words, "en", *["a", *[1] * 6]), (2, f"{words} {item}", "en", *["b", *[2] * 6]), (3, None, None, *[None] * 7)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}")
    benchmark = spark.createDataFrame([(1, item), (2, "worda")], "item_id long, text string")
    assert [tuple(r) for r in quality.keep_good(docs).orderBy("doc_id").collect()] == rows[:2]
    # The single word stands in both texts, yet only the copied sentence counts.
    kept = decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id")
    assert [tuple(r) for r in kept.collect()] == [rows[0], rows[2]] and kept.columns == docs.columns

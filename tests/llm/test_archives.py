import hashlib
import io

import pytest

from hearthlink.llm.archives import archive_pages, frames, parse_record, read_archives, write_archives
from texts import odd_texts, prose


def test_pages_round_trip(spark):
    pages = [t for t in odd_texts()] + [prose(i % 7, 400 if i % 2 else 30) for i in range(60)] + ["é" * 500, "é" * 500]
    rows = [(i, "http://x.example/a b\nc", t, 1) for i, t in enumerate(pages)] + [(None, None, None, 1), (99, None, pages[9], 1)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, row int")
    largest = {}
    for i, _, t, _ in rows:
        largest[t] = max(largest.get(t, -1), -1 if i is None else i)
    got = sorted(archive_pages(spark, docs).collect(), key=lambda r: -1 if r.page_id is None else r.page_id)
    assert len(got) == len(rows)
    for r, (i, _, t, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        raw = (t or "").encode()
        revisit = len(raw) >= 1000 and largest[t] != i
        assert tuple(r) == (i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response",
                            largest[t] if revisit else None, None)


def test_payloads_and_dictionary(spark, tmp_path):
    texts = [prose(i, 300).encode() for i in range(120)]
    rows = [(f"urn:x:{i}", "http://x.example", t, hashlib.sha1(t).hexdigest(), len(t), None) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "id string, url string, payload binary, digest string, bytes long, refers_to string")
    written = write_archives(pages.coalesce(1), f"file://{tmp_path}/warc").cache()
    path = written.first().path.removeprefix("file://")
    with open(path, "rb") as f:
        raw = f.read()
    assert raw[:4] == b"\x5d\x2a\x4d\x18"
    records = list(frames(io.BytesIO(raw)))
    assert [parse_record(r)["payload"] for r in records] == texts
    assert {bytes(r.payload) for r in read_archives(written).collect()} == set(texts)
    with pytest.raises(ValueError):
        list(frames(io.BytesIO(raw[:-5])))
    # Deliberately damaged records.
    assert parse_record(records[0][:-1])["problem"] == "wrong length"
    assert parse_record(records[0].replace(b"WARC-Date", b"Date"))["problem"] == "no warc-date"
    assert parse_record(records[0].replace(b"sha1:", b"sha1:0"))["problem"] == "wrong payload digest"
    assert parse_record(b"junk")["problem"] == "bad version line"


def test_empty_table(spark):
    assert archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopwise.llm import web_archive


@given(st.binary(max_size=300))
def test_chunks_round_trip(payload):
    assert web_archive.from_chunks(web_archive.to_chunks(payload)) == payload


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: evil" if i % 2 else None, h, "clash") for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string, digest string")


def test_pages_round_trip_with_segments_and_revisits(spark, scratch):
    long_text = "é<p>\r\n\r\n0\r\n" * 40_000
    shared = "s" * 1000
    htmls = [None, "", "short", "short", shared, shared, long_text, long_text, long_text + "x", shared, "t" * 999, "t" * 999]
    table = pages(spark, htmls)
    web_archive.write_archives(table.unionByName(table.where("page_id in (2, 8)")), f"{scratch}/w")
    rows = web_archive.read_archives(spark, f"{scratch}/w").distinct().collect()
    assert sorted(r.page_id for r in rows) == list(range(len(htmls)))
    last = {h: max(i for i, x in enumerate(htmls) if x == h) for h in htmls if h and len(h.encode()) >= 1000}
    for r in rows:
        payload = (htmls[r.page_id] or "").encode()
        stored_at = last.get(htmls[r.page_id], r.page_id)
        revisits = stored_at != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", stored_at) if revisits else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload is None if revisits else bytes(r.payload) == payload


def test_a_missing_segment_is_an_error(spark, scratch, monkeypatch):
    whole = web_archive.page_records
    cut = lambda **row: [record for k, record in enumerate(whole(**row)) if k != 1]
    block = list(cut(page_id=1, url="", payload=b"a" * 200_000, digest="d", stored_at=None))
    rows = [dict(zip(web_archive._NAMES, web_archive._parsed(web_archive._fields(r.partition(b"\r\n\r\n")[0]), r.partition(b"\r\n\r\n")[2][:-4]))) for r in block]
    batch = web_archive.pa.RecordBatch.from_pylist([{
        "origin": rows[0]["origin"], "payload_digest": "d", "total": rows[-1]["total"],
        "segments": [{"number": r["number"], "body": r["body"]} for r in rows]}])
    with pytest.raises(ValueError, match="segments"):
        list(web_archive._reassemble(iter([batch])))


def test_a_damaged_payload_is_an_error():
    # The page is made up, and one of its letters is changed on purpose.
    payload = b"a whole page"
    record, = web_archive.page_records(1, "", payload, hashlib.sha1(payload).hexdigest(), None)
    parse = lambda r: web_archive._parsed(web_archive._fields(r.partition(b"\r\n\r\n")[0]), r.partition(b"\r\n\r\n")[2][:-4])
    assert parse(record)[-1] == payload
    with pytest.raises(ValueError, match="digest"):
        parse(record.replace(b"whole", b"whale"))


def test_no_pages(spark, scratch):
    web_archive.write_archives(pages(spark, ["x"]).limit(0), f"{scratch}/e")
    assert web_archive.read_archives(spark, f"{scratch}/e").count() == 0

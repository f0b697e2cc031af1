"""Exact round trips through archives."""

import base64
import hashlib

import zstandard

from commutegrid.llm import archives


def test_round_trip(spark, tmp_path, monkeypatch):
    pages = [(1, "http://a/", "<p>é</p>\r\n\r\nx"), (2, None, "<p>é</p>\r\n\r\nx"), (3, "u v\n", None), (4, "c", ""), (5, "d", "y" * 3_000_000), (6, "e", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    index = archives.written(table, str(tmp_path)).cache()
    rows = {r.page_id: r for r in archives.read(index, str(tmp_path)).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {p: (r.record_type, r.refers_to) for p, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), 6: ("response", None)}
    placed = index.collect()
    for r in placed:
        content = archives.record_at(str(tmp_path), r.bundle, r.frame, r.offset, r.length)
        assert r.record_id.encode() in content and content.endswith(b"\r\n\r\n")
    assert len({(r.bundle, r.frame) for r in placed}) > 1
    # Any Zstandard reader can read the whole file.
    with open(tmp_path / placed[0].bundle, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == len({r.page_id for r in placed if r.bundle == placed[0].bundle})


def test_short_payloads_can_all_be_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (2, "b", "x")], "page_id long, url string, html string")
    assert {r.refers_to for r in archives.with_originals(pages, least=2).collect()} == {None}
    empty = archives.written(pages.limit(0), str(tmp_path))
    assert archives.read(empty, str(tmp_path)).collect() == []

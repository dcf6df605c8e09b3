"""Archives written and read back, with segments, copies and damage."""

import gzip

import pytest

from reelstat.llm import warc


def test_round_trip_with_segments_and_copies(table, tmp_path):
    large = "".join(chr(97 + i % 26) for i in range(50_000))
    rows = [(1, "http://a/", "x"), (2, None, large), (3, "http://b/\r\nX: y", None), (4, "u", "é"), (5, "u", "x"), (6, "u", ""),
            (7, "u", large), (2, None, large), (None, "u", "x"), (None, "u", "alone"), (8, "u", large + "!"), (8, "u", large + "!")]
    pages = table("page_id long, url string, html string, winner string", [(*r, "clash") for r in rows])
    found = warc.read_archives(warc.write_archives(pages, str(tmp_path), segment_bytes=4096)).collect()
    best = {}
    for page_id, _, html in rows:
        best[html or ""] = max(best.get(html or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html in rows:
        content = (html or "").encode()
        again = best[html or ""] not in (-1, page_id)
        want.append((page_id, len(content), warc.digest(content), "revisit" if again else "response",
                     best[html or ""] if again else None, None if again else content, True))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
            None if r.payload is None else bytes(r.payload), r.intact) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_missing_segment_is_reported(table, tmp_path):
    payload = b"z" * 10_000
    parts = list(warc.page_records(1, "u", payload, warc.digest(payload), None, False, 4096))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts[:1] + parts[2:]))
    (row,) = warc.read_archives(table("uri string", [(str(tmp_path / "a.warc.gz"),)])).collect()
    assert (row.page_id, row.intact, row.payload) == (1, False, None)
    assert gzip.decompress(parts[1]).startswith(b"WARC/1.1\r\nWARC-Type: continuation")


def test_broken_chunks_raise_and_empty_tables_work(table, tmp_path):
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    empty = table("page_id long, url string, html string", [])
    assert warc.read_archives(warc.write_archives(empty, str(tmp_path))).count() == 0

"""Round trips through written archives, and damaged records."""

import hashlib
import io

import pytest

from aewatch.llm import warc


def test_pages_round_trip(spark, tmp_path):
    long = "<p>é" * 60
    pages = [(4, "http://a/ü\r\n", long, 1), (2, None, long, 1), (9, "u", long, 1), (5, "u", "short", 1),
             (6, "u", "short", 1), (7, "u", None, 1), (8, "u", "", 1), (10, "u", "\r\n\r\n" * 50_000, 1),
             (2, None, long, 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int")
    folder = f"file://{tmp_path}/a"
    for size in (1, 1 << 20):
        kept = warc.write_archives(frame, folder, archive_bytes=size)
        assert kept.agg({"records": "sum"}).first()[0] == len(pages)
        got = warc.read_archives(kept, folder).collect()
        assert sorted(r.record_id for r in got) == sorted(f"urn:page:{p[0]}" for p in pages)
        html = {p[0]: (p[2] or "").encode() for p in pages}
        for r in got:
            page = int(r.record_id.split(":")[-1])
            assert (r.payload_bytes, r.payload_digest) == (len(html[page]), hashlib.sha256(html[page]).hexdigest())
            revisit = page in (4, 9)
            assert (r.record_type, r.refers_to) == (("revisit", "urn:page:2") if revisit else ("response", None))
            assert bytes(r.payload) == (b"" if revisit else html[page])
    assert warc.read_archives(warc.write_archives(frame.limit(0), folder), folder).count() == 0


def test_damage_is_found():
    one = warc.record_bytes("urn:page:1", "u", b"x" * 500)
    assert len(list(warc.read_records(io.BytesIO(one * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(one[:-30])))
    import zlib
    plain = zlib.decompress(one, wbits=31).replace(b"xxxx", b"xxyx", 1)
    pack = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(pack.compress(plain) + pack.flush())))

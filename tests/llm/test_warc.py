import hashlib

import pyarrow.fs as pafs
import zstandard

from cartwheel.llm import warc
from cartwheel.llm.warc import parse_records, read_bundles, read_frame, with_originals, write_bundles
from cartwheel.session import new_run_dir

LONG = "<p>é</p>" * 20
PAGES = [(3, "http://a/\r\nX: y", LONG), (1, None, LONG), (2, "http://b", LONG), (4, "u", "short"),
         (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 90_000),
         (1, None, LONG)]


def test_pages_come_back_from_the_archives(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    folder = new_run_dir(spark, "warc-test")
    index = write_bundles(with_originals(pages), folder)
    rows = read_bundles(index, folder).collect()
    assert len(rows) == len(PAGES)
    html = {i: (text or "").encode() for i, _, text in PAGES}
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == hashlib.sha256(html[r.page_id]).hexdigest()
        assert (r.record_type, r.refers_to) == (
            ("revisit", 1) if r.page_id in (2, 3) else ("response", None))
    for r in index.collect():  # any record is found by its index entry alone
        data = read_frame(folder, r.file, r.frame)[r.offset:r.offset + r.length]
        (headers, _), = parse_records(data)
        assert headers["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
    assert read_bundles(write_bundles(with_originals(pages.limit(0)), folder), folder).count() == 0


def test_ordinary_tools_can_read_a_bundle(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 10)
    bundle = warc.Bundle(pafs.LocalFileSystem(), str(tmp_path / "x.zst"))
    assert [bundle.add(x) for x in (b"12345", b"678", b"9abcdef", b"g" * 30)] == [
        (0, 0), (0, 5), (1, 0), (2, 0)]
    bundle.close()
    with open(tmp_path / "x.zst", "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole == b"123456789abcdef" + b"g" * 30

import base64
import hashlib

import zstandard
from pyarrow import fs

from billweave.llm import web_archive
from billweave.session import new_run_dir

PAGES = [(5, "http://a.example/", "<p>same</p>"), (3, "http://b.example/", "<p>same</p>"), (4, None, None), (6, "u", ""),
         (7, "http://c.example/", "é\r\n\r\nWARC/1.1\r\n"), (None, "http://d.example/", "no id"), (8, "u", "x" * 300_000),
         (3, "http://b.example/", "<p>same</p>")]


def archive(spark, pages):
    folder = new_run_dir(spark, "archive")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return web_archive.write_archive(df, folder if ":/" in folder else f"file://{folder}")


def test_round_trip(spark, monkeypatch):
    index = archive(spark, PAGES)
    rows = web_archive.read_archive(index).collect()
    first = {"<p>same</p>": 3, "": 4}
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        refers = first.get(html or "")
        refers = None if refers == page_id else refers
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id, "revisit" if refers else "response", refers, digest, b"" if refers else data))
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.digest, bytes(r.payload)) for r in rows), key=str) == sorted(want, key=str)


def test_one_record_opens_one_frame_and_any_decoder_reads_the_bundle(spark):
    index = archive(spark, PAGES)
    row = index.where("page_id = 7").first()
    only = web_archive.read_archive(index.where("page_id = 7")).collect()
    assert [bytes(r.payload).decode() for r in only] == [PAGES[4][2]]
    frames = web_archive.seek_table(row.bundle)
    assert frames[row.frame][:2] == (row.frame_start, row.frame_bytes)
    store, path = fs.FileSystem.from_uri(row.bundle)
    with store.open_input_file(path) as f:
        plain = zstandard.ZstdDecompressor().stream_reader(f.read(), read_across_frames=True).read()
    assert len(plain) == sum(size for _, _, size in frames) and plain.startswith(b"WARC/1.1")


def test_no_pages(spark):
    assert web_archive.read_archive(archive(spark, [])).count() == 0

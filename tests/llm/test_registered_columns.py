"""Digest and checksum columns of whole-table jobs against plain versions of what they return."""

import base64
import hashlib
import re
import zlib

import pytest

from billweave.llm import decontamination, sharding, web_archive
from billweave.llm.tables import read


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_hits(spark, folder):
    windows = {}
    for r in read(spark, folder, "benchmark").collect():
        item = words(r.text)
        for i in range(max(len(item) - 9, 1) if item else 0):
            windows.setdefault(tuple(item[i:i + 10]), set()).add(r.item_id)
    lengths, want = {len(w) for w in windows}, []
    for r in read(spark, folder, "documents").select("doc_id", "text").collect():
        text, hit, items = words(r.text), set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if (found := windows.get(tuple(text[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want.append((r.doc_id, len(text), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    got = decontamination.benchmark_hits(spark, folder).drop("n_near_items").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_even_shards(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in read(spark, folder, "documents").collect()}
    got, slots, sizes = sharding.even_shards(spark, folder).collect(), {}, dict.fromkeys(range(16), 0)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items())
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(map(len, texts.values())) + 2


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in read(spark, folder, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = [(i, len(t), base64.b32encode(hashlib.sha1(t).digest()).decode(), "response" if first[t] == i else "revisit",
             None if first[t] == i else first[t]) for i, t in sorted(pages.items())]
    got = web_archive.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == want

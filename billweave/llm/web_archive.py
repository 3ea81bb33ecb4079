"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames; a bundle is a series of
frames followed by a seek table in a skippable frame (the seekable format of
the Zstandard project), so any decoder can read the whole file and a reader
that knows the table can open one frame alone. An index maps every record to
its bundle, frame and offset inside the frame.

Tasks write bundles straight to the target folder, each attempt under names of
its own. The index names only files of attempts that succeeded, so a task
that runs again after a lost executor leaves unused files but no wrong ones.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from posixpath import join

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.llm.tables import read
from billweave.operators.lineage import cut_lineage
from billweave.session import new_run_dir

FRAME_BYTES = 1 << 20  # records are added to a frame until it holds this much
BUNDLE_BYTES = 1 << 28  # compressed size after which a new bundle starts
MIN_REVISIT_BYTES = 0  # equal payloads of at least this size are stored once
WARC_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture date

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# ids travel as text: pandas would turn a column with NULLs into floats
INDEX = ("record_id string, page_id string, bundle string, frame int, frame_start long, frame_bytes long, "
         "offset long, length long")


def _record(page, digest: str) -> tuple[str, bytes]:
    """Record id and bytes of one page's record."""
    revisit = page.refers_to is not None
    payload = b"" if revisit else page.payload
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page.page_id}:{digest}')}>"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {WARC_DATE}", f"WARC-Target-URI: {' '.join((page.url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: text/html; charset=utf-8",
        f"Page-ID: {'' if page.page_id is None else page.page_id}",
    ]
    if revisit:
        head += [f"Refers-To-Page-ID: {page.refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(payload)}")
    return record_id, "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


class _Bundle:
    """One open bundle file: collects records into frames and ends with the seek table."""

    def __init__(self, folder: str):
        self.path = join(folder, f"{uuid.uuid4().hex}.warc.zst")
        store, path = fs.FileSystem.from_uri(self.path)
        self._out = store.open_output_stream(path, compression=None)  # the frames are compressed already
        self._frame, self._frames, self._waiting, self.written = bytearray(), [], [], 0

    def add(self, record_id: str, page_id, data: bytes):
        self._waiting.append((record_id, page_id, len(self._frame), len(data)))
        self._frame += data
        return self.flush() if len(self._frame) >= FRAME_BYTES else []

    def flush(self):
        """Close the current frame; the index rows of its records."""
        if not self._waiting:
            return []
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self._frame))
        self._out.write(packed)
        rows = [(r, p, self.path, len(self._frames), self.written, len(packed), at, n) for r, p, at, n in self._waiting]
        self._frames.append((len(packed), len(self._frame)))
        self.written += len(packed)
        self._frame, self._waiting = bytearray(), []
        return rows

    def close(self):
        rows = self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self._frames) + struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()
        return rows


def seek_table(bundle: str) -> list[tuple[int, int, int]]:
    """``start, compressed size, size`` of every frame, read from the end of the bundle alone."""
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as f:
        size = f.size()
        f.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        f.seek(size - 9 - 8 * count)
        sizes = struct.iter_unpack("<II", f.read(8 * count))
    frames, start = [], 0
    for packed, plain in sizes:
        frames.append((start, packed, plain))
        start += packed
    return frames


def _read_frame(f, start: int, packed: int) -> bytes:
    f.seek(start)
    return zstandard.ZstdDecompressor().decompress(f.read(packed))


def _parse(frame: bytes, offset: int = 0):
    """``headers, payload`` of the records of a frame from ``offset`` on."""
    stream = io.BytesIO(frame)
    stream.seek(offset)
    while stream.readline():  # the version line
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name.rstrip(":")] = value
        payload = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, payload


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, payload, refers_to``: of equal payloads the smallest ``page_id`` is stored.

    ``refers_to`` is NULL for stored payloads and names the storing page
    otherwise. Rows that repeat the storing page are stored too. NULL html is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha", F.unhex(F.sha1("payload")))
    # only digests that repeat are joined; a hot one is a single row here
    firsts = rows.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("_sha").alias("_first_sha")).agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    joined = rows.join(firsts, F.col("_sha") == F.col("_first_sha"), "left")
    refers = F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first"))
    return joined.select("page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), refers.alias("refers_to"),
                         "_sha")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return the index.

    ``folder`` is a URI that all executors can write to. Columns of the index:
    record and page id, bundle, frame number, start and compressed size, offset and length in the frame.
    """

    def write(batches):
        bundle = None
        columns = [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            done = []
            for page in batch.itertuples(index=False):
                bundle = bundle or _Bundle(folder)
                record_id, data = _record(page, base64.b32encode(page.sha).decode())
                done += bundle.add(record_id, page.page_id, data)
                if bundle.written >= BUNDLE_BYTES:
                    done += bundle.close()
                    bundle = None
            yield pd.DataFrame(done, columns=columns)
        if bundle:
            yield pd.DataFrame(bundle.close(), columns=columns)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = mark_revisits(pages).select(
        F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"), F.col("_sha").alias("sha")
    )
    index = rows.mapInPandas(write, INDEX).withColumn("page_id", F.col("page_id").cast("long"))
    return cut_lineage(index, "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """``record_id, page_id, url, record_type, refers_to, digest, payload`` of the records in ``index``.

    Opens only the frames that ``index`` names, so a filtered index reads a few records.
    """

    def load(batches):
        for batch in batches:
            for bundle, frames in batch.groupby("bundle"):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as f:
                    for frame in frames.itertuples():
                        data, offsets = _read_frame(f, frame.frame_start, frame.frame_bytes), frame.offsets
                        found = [next(_parse(data, at)) for at in offsets]
                        yield pd.DataFrame([(
                            h["WARC-Record-ID"], h["Page-ID"] or None, h["WARC-Target-URI"], h["WARC-Type"],
                            h.get("Refers-To-Page-ID"),
                            h["WARC-Payload-Digest"].removeprefix("sha1:") if h["WARC-Type"] == "revisit" else _digest(p), p,
                        ) for h, p in found], columns="record_id page_id url record_type refers_to digest payload".split())

    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    records = frames.mapInPandas(
        load, "record_id string, page_id string, url string, record_type string, refers_to string, digest string, payload binary"
    )
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archived_pages(spark, root: str) -> DataFrame:
    """Every page as it stands in the archive: size and digest of its payload, record type and reference."""
    folder = new_run_dir(spark, "web-archive")
    index = write_archive(read(spark, root, "pages"), folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    records = cut_lineage(read_archive(index).select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes")
    ), "archived")
    # a revisit's payload is that of the record it refers to
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("_stored"), F.col("digest").alias("_digest"), F.col("bytes").alias("_bytes")
    ).distinct()
    full = records.join(stored, (F.col("refers_to") == F.col("_stored")) & (F.col("digest") == F.col("_digest")), "left")
    return full.select(
        "page_id", F.coalesce("_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("_digest", "digest").alias("payload_digest"), "record_type", "refers_to",
    )

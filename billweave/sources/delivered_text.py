"""A data source for delivered text files that looks at bytes only.

Readers that guess from a file's name unpack a text called ``H.gz`` and fail
on ``12:30.dat``. This one treats names as plain labels. Files are cut into
byte ranges of ``rangeBytes``, so a large file is read by many tasks; a line belongs to the
range in which it begins. Only a line feed ends a line.

Any store that pyarrow opens will do: local and shared folders, ``hdfs://``,
``s3://``, ``gs://`` and ``abfs://``.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_BYTES = 128 << 20
CHUNK_BYTES = 4 << 20
TEXT_SCHEMA = "source_file string, range_start long, place long, value binary"
COUNT_SCHEMA = "source_file string, range_start long, lines long"


@dataclass
class ByteRange(InputPartition):
    name: str
    path: str
    start: int
    end: int


class DeliveredText(DataSource):
    """``delivered_text``: lines with their file, range and place in it, or (``count``) the number of lines per range."""

    @classmethod
    def name(cls):
        return "delivered_text"

    def schema(self):
        return COUNT_SCHEMA if self.options.get("count") == "true" else TEXT_SCHEMA

    def reader(self, schema):
        return _RangeReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)), self.options.get("count") == "true")


class _RangeReader(DataSourceReader):
    def __init__(self, path: str, range_bytes: int, count: bool):
        self.path, self.range_bytes, self.count = path, range_bytes, count

    def partitions(self):
        store, base = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(base)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [info] if info.type == fs.FileType.File else [
            f for f in store.get_file_info(fs.FileSelector(base)) if f.type == fs.FileType.File and f.base_name[0] not in "._"
        ]
        return [
            ByteRange(f.base_name, f.path, at, min(at + self.range_bytes, f.size))
            for f in files for at in range(0, f.size, self.range_bytes)
        ] or [ByteRange("", "", 0, 0)]

    def read(self, part: ByteRange):
        place = 0
        for lines in self._lines(part) if part.path else ():
            n = len(lines)
            if not self.count:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.name] * n), pa.array([part.start] * n, pa.int64()),
                     pa.array(range(place, place + n), pa.int64()), pa.array(lines, pa.binary())],
                    ["source_file", "range_start", "place", "value"])
            place += n
        if self.count and part.path:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.name]), pa.array([part.start], pa.int64()), pa.array([place], pa.int64())],
                ["source_file", "range_start", "lines"])

    def _lines(self, part: ByteRange):
        """Lists of the lines that begin in the range, a chunk at a time."""
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(part.path) as file:
            # the line that crosses the start belongs to the range before; starting one byte early finds its end
            at = max(0, part.start - 1)
            file.seek(at)
            skipping, kept = part.start > 0, []
            while True:
                inside = at < part.end
                chunk = file.read(min(CHUNK_BYTES, part.end - at) if inside else CHUNK_BYTES)
                at += len(chunk)
                if skipping and chunk:
                    cut = chunk.find(b"\n")
                    if cut < 0:
                        if at >= part.end:
                            return  # no line begins here
                        continue
                    chunk, skipping = chunk[cut + 1:], False
                    if not chunk:
                        if at >= part.end:
                            return
                        continue
                if not chunk:
                    if at and kept and any(kept):
                        yield [b"".join(kept)]
                    return
                if inside:
                    *whole, rest = chunk.split(b"\n")
                    if whole:
                        whole[0] = b"".join([*kept, whole[0]])
                        yield whole
                        kept = []
                    kept.append(rest)
                    if at >= part.end and not any(kept):
                        return  # the range ends with its last line
                else:
                    cut = chunk.find(b"\n")
                    kept.append(chunk if cut < 0 else chunk[:cut])
                    if cut >= 0:
                        yield [b"".join(kept)]
                        return

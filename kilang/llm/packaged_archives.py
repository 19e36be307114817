"""Web archives packaged as ZIP files, read record by record where they lie.

Such a package stores its WARC files uncompressed, each record a gzip member of its own, beside an index
that gives every record's offset and length. The reader parses the package's directory (ZIP64 fields too),
reads the indexes, and fetches each record with one range read; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
TASK_BYTES = 64 << 20

RECORDS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


class Member(NamedTuple):
    name: str
    method: int  # 0: stored
    header_at: int
    size: int


def open_archive(uri: str) -> pa.NativeFile:
    files, path = FileSystem.from_uri(uri)
    return files.open_input_file(path)


def read_range(file: pa.NativeFile, at: int, size: int) -> bytes:
    file.seek(at)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"the archive ends {size - len(data)} bytes early")
    return data


def members(file: pa.NativeFile) -> list[Member]:
    """The package's members, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, at = struct.unpack_from("<QQQ", read_range(file, wide_at, 56), 32)
    directory, found, here = read_range(file, at, length), [], 0
    for _ in range(count):
        if directory[here : here + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        (method,) = struct.unpack_from("<H", directory, here + 10)
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", directory, here + 20)
        (header_at,) = struct.unpack_from("<I", directory, here + 42)
        field = here + 46 + name
        stop = field + extra
        while field + 4 <= stop:
            kind, width = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header_at = next(values) if header_at == 0xFFFFFFFF else header_at
            field += 4 + width
        found.append(Member(directory[here + 46 : here + 46 + name].decode(), method, header_at, packed))
        here = stop + comment
    return found


def data_start(file: pa.NativeFile, member: Member) -> int:
    name, extra = struct.unpack_from("<HH", read_range(file, member.header_at, 30), 26)
    return member.header_at + 30 + name + extra


def _index_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Lines of a stored or deflated index, plain or gzip, block by block."""
    at, left, rest = data_start(file, member), member.size, b""
    steps = [zlib.decompressobj(-15)] if member.method else []
    if member.name.endswith(".gz"):
        steps.append(zlib.decompressobj(31))
    while left:
        data = read_range(file, at, min(BLOCK, left))
        at, left = at + len(data), left - len(data)
        for number, step in enumerate(steps):
            out = step.decompress(data)
            while step.unused_data and number == len(steps) - 1 and member.name.endswith(".gz"):
                step, more = zlib.decompressobj(31), step.unused_data
                out += step.decompress(more)
                steps[number] = step
            data = out
        *lines, rest = (rest + data).split(b"\n")
        yield from lines
    if rest:
        yield rest


def read_index(archives: DataFrame) -> DataFrame:
    """One row per indexed record of the packages named in ``archive``: where it starts and its length."""

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["archive"].dropna():
                with open_archive(uri) as file:
                    found = members(file)
                    starts = {
                        m.name.rsplit("/", 1)[-1]: data_start(file, m)
                        for m in found if m.name.startswith("archive/") and not m.method
                    }
                    rows: list[tuple[str, int, int]] = []
                    for index in (m for m in found if m.name.startswith("indexes/") and ".cdx" in m.name):
                        for line in _index_lines(file, index):
                            if b"{" in line:
                                entry = json.loads(line[line.index(b"{") :])
                                at = starts[entry["filename"].rsplit("/", 1)[-1]] + int(entry["offset"])
                                rows.append((uri, at, int(entry["length"])))
                            if len(rows) == 10_000:
                                yield pd.DataFrame(rows, columns=["archive", "at", "length"])
                                rows = []
                    yield pd.DataFrame(rows, columns=["archive", "at", "length"])

    return archives.select("archive").mapInPandas(located, "archive string, at bigint, length bigint")


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(packed: bytes) -> tuple:
    """The fields of ``RECORDS`` after the archive name, from one gzip member."""
    head, _, body = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    body = body[: int(fields.get("content-length", 0))]
    http, _, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
    if fields.get("warc-type") == "revisit":  # the payload is in the record it refers to
        size = int(_fields(http).get("content-length", 0))
        digest, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    identity, refers_to = (x.strip("<>") if x else None for x in map(fields.get, ("warc-record-id", "warc-refers-to")))
    return identity, fields.get("warc-type"), fields.get("warc-target-uri"), refers_to, digest, size, payload


def read_records(archives: DataFrame) -> DataFrame:
    """All records of the packages named in ``archive``, with the columns of ``RECORDS``.

    The digest is the SHA-1 of the payload in base 32. A revisit has no payload of its own; its size and
    digest are those of the payload it stands for. Neighbouring records are read by one task, up to
    ``TASK_BYTES``. Null names are skipped; a damaged package fails the job.
    """

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, file = None, None
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for archive, at, length in batch[["archive", "at", "length"]][start : start + 500].itertuples(index=False):
                    if archive != uri:
                        uri, file = archive, open_archive(archive)
                    rows.append((archive, *parse_record(read_range(file, at, length))))
                yield pd.DataFrame(rows, columns=names)

    index = read_index(archives).withColumn("block", F.floor(F.col("at") / TASK_BYTES))
    return index.repartition("archive", "block").sortWithinPartitions("archive", "at").mapInPandas(fetched, RECORDS)

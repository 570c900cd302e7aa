"""WARC records inside ZIP packages: a writer, and a reader that takes byte ranges.

A package is a ZIP file with two stored members: the WARC file, whose records
are compressed one by one, and an index with each record's place. Nothing has
to be unpacked. The reader takes the end of the file, follows it to the central
directory (the ZIP64 one where sizes need it), finds where the members begin,
reads the index, and then reads each record by its byte range.

Files are opened through ``pyarrow.fs``, so a package may lie on a local disk or
in any store that the executors reach. A retried task writes a package of a new
name, and only packages named by the finished job's manifest are ever read.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import stored
from flatscope.session import fresh_dir

PACKAGE_BYTES = 256_000_000
READ_AHEAD = 1 << 20
WARC_MEMBER, INDEX_MEMBER = "data.warc.gz", "index.jsonl"
_WIDE = 0xFFFFFFFF
_DATE = "2000-01-01T00:00:00Z"


@dataclass(frozen=True)
class Member:
    """A stored member of a package: where its bytes begin in the file, and how many they are."""

    name: str
    start: int
    size: int


# ------------------------------------------------------------------ packages

class PackageWriter:
    """Writes stored members of any length one after another, always with ZIP64 sizes."""

    def __init__(self, out):
        self.out, self.at, self.done = out, 0, []

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def open(self, name: str) -> None:
        self.name, self.header, self.crc, self.size = name.encode(), self.at, 0, 0
        # Bit 3: checksum and sizes follow the data, as they are not known yet.
        self._put(struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 8, 0, 0, 33, 0, _WIDE, _WIDE, len(self.name), 20)
                  + self.name + struct.pack("<HHQQ", 1, 16, 0, 0))

    def write(self, data: bytes) -> int:
        """Append to the open member; returns the place of ``data`` in it."""
        place, self.size = self.size, self.size + len(data)
        self.crc = zlib.crc32(data, self.crc)
        self._put(data)
        return place

    def close_member(self) -> None:
        self._put(struct.pack("<IIQQ", 0x08074B50, self.crc, self.size, self.size))
        self.done.append((self.name, self.header, self.crc, self.size))

    def finish(self) -> None:
        """Write the central directory, its ZIP64 record and the end record."""
        start = self.at
        for name, header, crc, size in self.done:
            self._put(struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 8, 0, 0, 33, crc, _WIDE, _WIDE,
                                  len(name), 28, 0, 0, 0, 0, _WIDE)
                      + name + struct.pack("<HHQQQ", 1, 24, size, size, header))
        end, n = self.at, len(self.done)
        self._put(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, n, n, end - start, start)
                  + struct.pack("<IIQI", 0x07064B50, 0, end, 1)
                  + struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, n, n, _WIDE, _WIDE, 0))


def _range(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"package ends before byte {start + size}")
    return data


def members(file, length: int) -> dict[str, Member]:
    """The stored members of a ZIP package, from its central directory."""
    tail_start = max(0, length - 65_557)  # the end record and the longest comment
    tail = _range(file, tail_start, length - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if _WIDE in (size, start) or count == 0xFFFF:
        locator = _range(file, tail_start + at - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the package lacks its ZIP64 locator")
        record = _range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, found, at = _range(file, start, size), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_note
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # only values that did not fit are here, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == _WIDE else full
                packed = next(wide) if packed == _WIDE else packed
                header = next(wide) if header == _WIDE else header
            extra = extra[4 + n:]
        if method == 0:  # a compressed member has no byte ranges to read
            n_name, n_extra = struct.unpack_from("<HH", _range(file, header, 30), 26)
            found[name] = Member(name, header + 30 + n_name + n_extra, packed)
    return found


# ------------------------------------------------------------------- records

def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, size: int,
                refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit of an earlier page without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    # A line break in an address would end the header.
    target = "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", _DATE), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    if refers_to is not None:
        fields[4:4] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> dict:
    """The page, payload, digest and kind of a compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda key: int(warc[key].removeprefix("<urn:page:").removesuffix(">")) if key in warc else None
    return {"page_id": page("WARC-Record-ID"), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
            "payload": payload if warc["WARC-Type"] == "response" else None,
            "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": page("WARC-Refers-To")}


# ---------------------------------------------------------------- Spark jobs

def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages with payload, size, digest and the first page of the same payload.

    Only digests and ids are grouped, never payloads.
    """
    payload = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keyed = payload.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    copied = (keyed.where(F.col("size") >= min_bytes).groupBy("digest", "size")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return (keyed.join(copied.drop("copies"), ["digest", "size"], "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
            .select("page_id", "url", "size", "digest", "refers_to",
                    F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")))


def write_packages(spark: SparkSession, pages: DataFrame, folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the manifest: ``path``, ``records``.

    A null ``html`` is an empty payload. Of pages whose payloads are equal and
    have ``min_bytes`` or more, the one with the smallest id is a response and
    the others revisit it. Rows without an id are left out. Each task writes its
    own packages, and begins a new one after PACKAGE_BYTES.
    """
    target = folder or fresh_dir(spark, "packages")
    root = target if "://" in target or target.startswith("file:") else f"file://{target}"

    def write(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        store.create_dir(base, recursive=True)
        package = None

        def finish():
            package.close_member()
            package.open(INDEX_MEMBER)
            package.write("".join(json.dumps(x) + "\n" for x in index).encode())
            package.close_member()
            package.finish()
            package.out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "records": [len(index)]})
        for frame in frames:
            for row in frame.to_pylist():
                if package is None:
                    name, index = f"{uuid.uuid4().hex}.zip", []
                    package = PackageWriter(store.open_output_stream(f"{base}/{name}"))
                    package.open(WARC_MEMBER)
                digest = base64.b32encode(binascii.unhexlify(row["digest"])).decode()
                record = warc_record(row["page_id"], row["url"], row["payload"] or b"", digest, row["size"],
                                     row["refers_to"])
                index.append({"offset": package.write(record), "length": len(record)})
                if package.at >= PACKAGE_BYTES:
                    yield finish()
                    package = None
        if package is not None:
            yield finish()

    rows = _with_revisits(pages.where("page_id IS NOT NULL"), min_bytes)
    return stored(spark, rows.mapInArrow(write, "path string, records bigint"), "package-manifest")


def read_packages(manifest: DataFrame) -> DataFrame:
    """Every record of the packages named by ``path``, read by its byte range.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest`` and ``refers_to``.
    """
    columns = ("page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
               "payload_digest string, refers_to bigint")
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.int64())])

    def read(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for path in frame.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    found = members(file, file.size())
                    warc, index = found[WARC_MEMBER], found[INDEX_MEMBER]
                    rows, size = [], 0
                    for line in _range(file, index.start, index.size).splitlines():
                        entry = json.loads(line)
                        rows.append(parse_record(_range(file, warc.start + entry["offset"], entry["length"])))
                        size += entry["length"]
                        if size >= READ_AHEAD:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
    return manifest.select("path").mapInArrow(read, columns)

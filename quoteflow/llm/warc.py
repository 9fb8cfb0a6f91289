"""WARC archives: one gzip member per record, written and read in sequence.

Pages become response records.  Of pages with the same payload of at least 1000 bytes only
that with the largest id is stored in full; the others become revisit records, which hold
the response's HTTP head alone and refer to it.  Every task writes archives of its own.
Only the files of tasks that succeeded are listed, so a repeated task leaves no doubles.

The reader decompresses a file piece by piece, one member at a time, takes header and block
by their stated lengths, and checks the digests of the block and the payload.

Archives lie in a folder that all executors reach, local or in a store that Arrow opens.
Null payloads are empty.  A null id is kept as such and never referred to; rows with the
same id are records of their own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRAWL_DATE = "1970-01-01T00:00:00Z"

RECORD = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("record_type", T.StringType()),
                       T.StructField("target_uri", T.StringType()), T.StructField("refers_to", T.LongType()),
                       T.StructField("payload_digest", T.StringType()), T.StructField("payload_bytes", T.LongType()),
                       T.StructField("payload", T.BinaryType())])


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(record: int | None) -> str:
    return f"<urn:page:{'' if record is None else record}>"


def record_bytes(record: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(record), "WARC-Date": CRAWL_DATE}
    if uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": PROFILE}
    fields |= {"WARC-Payload-Digest": digest, "WARC-Block-Digest": _sha1(block),
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _filled(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(b""))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Columns record_id, uri and payload, and refers_to: the response that holds the payload."""
    pages = pages.withColumn("payload", _filled("payload")).withColumn("digest", F.sha1("payload"))
    stored = (pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("record_id").alias("stored"), F.count("*").alias("times")).where("times > 1 and stored is not null"))
    return (pages.join(stored, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("stored")), F.col("stored")))
            .select("record_id", "uri", "payload", "refers_to"))


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write record_id, uri and payload into archives; returns the list of files, one row each.

    ``folder`` is a new one; the list itself is stored beside the archives.
    """
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(f"{path}/archives")
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            for record, uri, payload, refers_to in zip(*(batch[c] for c in ("record_id", "uri", "payload", "refers_to")), strict=True):
                if out is None:
                    name, records, size = f"archives/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                body = payload.as_py()
                member = record_bytes(record.as_py(), uri.as_py(), body, _sha1(body), refers_to.as_py())
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

    with_revisits(pages).mapInArrow(archive, "file string, records long, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


class _Members:
    """Reads the decompressed bytes of one gzip member after another."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.packed, self.held = source, b"", b""
        self.unpacker = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress one more piece of this member; false at its end."""
        if self.unpacker.eof:
            return False
        packed = self.packed or self.source.read(READ_BYTES)
        if not packed:
            raise ValueError("the archive ends within a record")
        self.held += self.unpacker.decompress(packed, READ_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.held.find(mark)) < 0:
            if not self.more():
                raise ValueError("a record has no complete header")
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        parts, held = [self.held], len(self.held)
        while held < size:
            self.held = b""
            if not self.more():
                raise ValueError("a record is shorter than its stated length")
            parts.append(self.held)
            held += len(self.held)
        whole = b"".join(parts)
        self.held = whole[size:]
        return whole[:size]

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the file."""
        while self.more():
            pass
        if self.held.strip(b"\r\n"):
            raise ValueError("a record is longer than its stated length")
        self.held = b""
        self.packed = self.packed or self.source.read(READ_BYTES)
        self.unpacker = zlib.decompressobj(31)
        return bool(self.packed)


def _fields(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def read_records(source: BinaryIO) -> Iterator[tuple]:
    """The records of an archive as tuples of RECORD's columns; ValueError if one is damaged."""
    members = _Members(source)
    members.packed = source.read(READ_BYTES)
    more = bool(members.packed)
    while more:
        fields = _fields(members.until(b"\r\n\r\n"))
        block = members.take(int(fields["content-length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        if _sha1(block) != fields["warc-block-digest"] or not revisit and _sha1(payload) != fields["warc-payload-digest"]:
            raise ValueError(f"a digest of record {fields['warc-record-id']} doesn't fit")
        yield (_number(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), _number(fields.get("warc-refers-to")),
               base64.b32decode(fields["warc-payload-digest"][5:]).hex(), int(_fields(head)["content-length"]), None if revisit else payload)
        more = members.next_member()


def read(files: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, one task per archive."""
    names = RECORD.fieldNames()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    held, size = [], 0
                    for record in read_records(source):
                        held.append(record)
                        size += len(record[-1] or b"")
                        if size >= 8 * READ_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(records, RECORD)

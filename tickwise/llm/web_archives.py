"""WARC archives with one Zstandard frame per record and the dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import shared_folder, stored

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds an archive's dictionary
ARCHIVE_BYTES = 256 << 20  # an archive that reaches this size is closed and the next one begun
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20  # the dictionary is trained on the first records of an archive, up to this size
_READ_BYTES = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def _open(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file's address, written with or without the empty host."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", address))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit that only keeps the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', _escape, url or 'about:blank')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _escape(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def parse_record(record: bytes) -> dict:
    """Headers (lower-case names), HTTP payload and its length; raises ArchiveError where something is inconsistent."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ArchiveError("a record must start with its version and end its header with an empty line")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"Content-Length is {length}, the block has {len(rest) - 4} bytes")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    size = int(size[1]) if size else len(payload)
    if headers["warc-type"] == "response":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if size != len(payload) or digest and digest != payload_digest(payload):
            raise ArchiveError(f"the payload of {headers['warc-record-id']} differs from its length or digest")
    return headers | {"payload": payload, "payload_bytes": size}


class ArchiveWriter:
    """Writes records to one archive; the dictionary is trained on the first ones."""

    def __init__(self, file: BinaryIO):
        self.file, self.waiting, self.waiting_bytes = file, [], 0
        self.compressor, self.records, self.bytes = None, 0, 0

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 64 << 10] for r in self.waiting])
            content = dictionary.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        except zstandard.ZstdError:  # too few or too small records: the format allows archives without a dictionary
            dictionary = None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []

    def _put(self, data: bytes) -> None:
        self.file.write(data)
        self.bytes += len(data)

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.file.close()


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The parsed records of an archive, one frame at a time."""
    data = file.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        content = file.read(size)
        if len(content) != size:
            raise ArchiveError("the dictionary frame is cut off")
        if content[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary itself may be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or file.read(_READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = file.read(_READ_BYTES)
            if not data:
                raise ArchiveError("the last frame is cut off")
        yield parse_record(b"".join(parts))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a record for every page below ``folder``; returns (archive, records, bytes) of the archives.

    Of pages with equal payloads (the html in UTF-8; null counts as empty) the one
    with the smallest id becomes a response with the payload, the others revisits that
    refer to it. Rows that repeat an id and payload become responses if the first does. A
    page without an id is always a response. Every task writes files of its own,
    and only those of successful tasks are listed. Other columns are not read.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("order").cast("string").alias("first")).transform(stored)
    rows = rows.join(first, "digest").select("id", "url", "payload", "first")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, address, done = None, "", []
        for batch in batches:
            for number, url, text, origin in zip(*(batch[c] for c in ("id", "url", "payload", "first"))):
                if writer is None:
                    address = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    system, path = _open(address)
                    system.create_dir(path.rpartition("/")[0])
                    writer = ArchiveWriter(system.open_output_stream(path, compression=None))
                body = text.as_buffer().to_pybytes()
                number, origin = number.as_py(), origin.as_py()
                revisit = number is not None and number != origin
                writer.add(make_record(_urn(number), url.as_py(), date, body, payload_digest(body), _urn(origin) if revisit else None))
                if writer.bytes >= ARCHIVE_BYTES:
                    writer.close()
                    done.append((address, writer.records, writer.bytes))
                    writer = None
        if writer:
            writer.close()
            done.append((address, writer.records, writer.bytes))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["archive", "records", "bytes"])

    return rows.mapInArrow(write, "archive string, records bigint, bytes bigint").transform(stored)


def _urn(number: str | None) -> str:
    return f"urn:uuid:{uuid.uuid4()}" if number is None else f"urn:page:{number}"


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives whose addresses are in column ``archive``.

    Columns: record_id, record_type, url, date, payload_digest, payload_bytes (of the
    full payload, also for revisits), refers_to, and the payload if asked for (null
    for revisits). A broken record raises ArchiveError with the archive's address. Null addresses are skipped.
    """
    kinds = "record_id string, record_type string, url string, date string, payload_digest string, " \
            "payload_bytes bigint, refers_to string" + ", payload binary" * with_payload
    names = [k.split()[0] for k in kinds.split(", ")]

    def rows(address: str) -> Iterator[tuple]:
        system, path = _open(address)
        with system.open_input_stream(path, compression=None) as file:
            try:
                for r in read_records(file):
                    revisit = r["warc-type"] == "revisit"
                    row = (r["warc-record-id"].strip("<>"), r["warc-type"], r.get("warc-target-uri"), r["warc-date"],
                           r.get("warc-payload-digest", "").removeprefix("sha1:") or None, r["payload_bytes"],
                           r.get("warc-refers-to", "").strip("<>") or None)
                    yield (*row, None if revisit else r["payload"]) if with_payload else row
            except (ArchiveError, zstandard.ZstdError, UnicodeDecodeError) as error:
                raise ArchiveError(f"{address}: {error}") from error

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(k.split()[1], pa.string()))
                            for n, k in zip(names, kinds.split(", "))])
        for batch in batches:
            for address in batch["archive"].to_pylist():
                held, size = [], 0
                for row in rows(address):
                    held.append(row)
                    size += 200 + len(row[-1] or b"") * with_payload
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    wanted = archives.select("archive").filter("archive IS NOT NULL")
    return wanted.repartition(F.col("archive")).mapInArrow(read, kinds)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write the pages to archives in the shared folder and return the records read back from them."""
    folder = shared_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, id_col, url_col, html_col), with_payload=False)

"""Web archives in Zstandard: writing pages to them and reading any such archive back.

An archive begins with a skippable frame that holds the compression dictionary.  Each
record follows in a frame of its own, so records can be fetched and checked one by one.
Pages are stored as HTTP responses.  Of pages with equal content only the one with the
largest id is stored; the others become revisits that refer to it.

Spark lists, splits and commits the files, so archives can lie in any store that Spark
reads, and a task that is run again leaves nothing behind.  Each archive is about
``ARCHIVE_BYTES`` long, as its reader holds one whole archive at a time.

A NULL page is an empty one, and a page without a URL has no target address.  Pages that
repeat the largest id of their content are all stored in full.  A page without an id is
stored as a revisit if an equal page has one.  An empty table gives no archives, and an
empty folder no records.  Other columns are ignored.

Reading never stops at a damaged record: it has a row whose ``problem`` says what is wrong.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_checked
from tidewater.session import cut_lineage, shared_folder
from tidewater.sources.tables import table_path

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLE = 1_000  # pages that the dictionary is made from
SAMPLE_CHARS = 8_192  # of each of them
MOST_GROUPS = 200_000  # groups of equal pages that are sent to every task

# Magic numbers: a frame of data, the frame of the dictionary, and the 16 kinds of frames to skip.
FRAME, DICTIONARY_FRAME, SKIPPABLE = 0xFD2FB528, 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, offset bigint, record_type string, record_id string, refers_to string, "
                 "target_uri string, payload_digest string, payload_bytes bigint, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Writing ------------------------------------------------------------------------


def _lines(first: str, fields: dict[str, str | None]) -> bytes:
    """A header: its first line, then every field that has a value."""
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A page as a record; a revisit if ``response``, the page that is stored for its content, is another one."""
    stored = response is None or response == page_id
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block += payload if stored else b""
    return _lines("WARC/1.1", {
        "WARC-Type": "response" if stored else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Refers-To": None if stored else f"<urn:page:{response}>",
        "WARC-Profile": None if stored else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }) + block + b"\r\n\r\n"


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary made from a bounded sample of pages; empty if they are too few or too short for one."""
    sample = pages.select(F.substring("html", 1, SAMPLE_CHARS)).dropna().limit(DICTIONARY_SAMPLE).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all pages as archives below ``folder``, which must be new."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("content"))
    equal = cut_lineage(rows.groupBy("content").agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
                        .where("pages > 1").drop("pages"))
    rows = rows.join(broadcast_checked(equal, MOST_GROUPS), "content", "left").drop("content")
    dictionary = _dictionary(pages)
    date = f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary)
        known.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(dict_data=known if dictionary else None, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [head], 0
        for batch in batches:
            for row in zip(*batch.columns):
                frames.append(compressor.compress(_record(*(value.as_py() for value in row), date)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(frames)], pa.binary())})
                    frames, size = [head], 0
        if size:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(frames)], pa.binary())})

    # The text writer stores each row as it is and ends it with a separator: here, a frame that readers skip.
    (rows.mapInArrow(packed, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME.decode()).text(folder))


# Reading ------------------------------------------------------------------------


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame of data at ``start`` ends, told by the sizes of its blocks."""
    head = bytes(data[start:start + 18])
    at, last = start + zstandard.frame_header_size(head), False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)  # kind 1: one byte, repeated
        if at > len(data) or kind == 3:
            raise ValueError("frame is cut off or damaged")
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Offset of each frame with its content, or with what is wrong with it."""
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        start = at
        try:
            magic, size = struct.unpack("<II", data[at:at + 8])
            if magic in SKIPPABLE:
                at += 8 + size
                if at > len(data):
                    raise ValueError("frame is cut off or damaged")
                if magic == DICTIONARY_FRAME and start == 0:
                    known = bytes(data[8:at])
                    if known[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
                        known = decoder.decompressobj().decompress(known)
                    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
                continue
            at = _frame_end(data, start)
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            yield start, None, f"rest of the archive cannot be read: {error}"
            return
        try:
            content = decoder.decompressobj()
            yield start, content.decompress(data[start:at]), None if content.eof else "frame is cut off or damaged"
        except zstandard.ZstdError as error:
            yield start, None, str(error)


def _header(text: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header, field names in lower case."""
    first, *lines = text.decode("utf-8", "replace").split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"header line without a name: {line[:80]}")
        fields[name.strip().lower()] = value.strip()
    return first, fields


def _parts(record: bytes) -> tuple[bytes, bytes]:
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("header has no end")
    return head, rest


def _read_record(record: bytes) -> dict:
    """The fields of a record; raises ValueError where header, lengths and digest do not agree with its content."""
    head, rest = _parts(record)
    version, fields = _header(head)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError("header lacks " + ", ".join(sorted(missing)))
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("length of the record is wrong")
    payload, size = rest[:-4], len(rest) - 4
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("content-type", "").startswith("application/http"):
        http, payload = _parts(payload)
        stated = _header(http)[1].get("content-length")
        size = int(stated) if kind == "revisit" and stated else len(payload)
        if stated and stated != str(size):
            raise ValueError("length of the payload is wrong")
    if kind != "revisit" and digest and fields["warc-payload-digest"].startswith("sha1:") \
            and digest != payload_digest(payload):
        raise ValueError("digest of the payload is wrong")
    return {"record_type": kind, "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives below ``folder``.

    ``offset`` is where the record's frame begins.  ``payload`` has no HTTP header.
    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the payload it refers to.
    A record whose frame, header, length or digest is wrong has only ``archive``, ``offset`` and ``problem``.
    """
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for offset, record, problem in _frames(memoryview(content.as_buffer())):
                    row = {"archive": path.as_py(), "offset": offset, "problem": problem}
                    if problem is None:
                        try:
                            row |= _read_record(record)
                        except ValueError as error:
                            row["problem"] = str(error)
                    rows.append(row)
                    size += len(record or b"")
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    types = {"string": text, "bigint": number, "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """What archives of :func:`write_archives` say of each page."""
    def page(name):
        return F.nullif(F.regexp_extract(name, "^urn:page:(.*)$", 1), F.lit("")).try_cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records of the archives."""
    folder = shared_folder(spark, "web-archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return page_records(read_archives(spark, folder))

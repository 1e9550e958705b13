"""Pages come back from their archives, also through another reader, and damage is reported."""

import base64
import glob
import hashlib
import io
import struct

import zstandard

from tidewater.llm.web_archives import (DICTIONARY_FRAME, archived_pages, page_records, payload_digest, read_archives,
                                        write_archives)

SCHEMA = "payload string, page_id bigint, url string, html string"


def expected(rows):
    """Page, length, digest, type and reference of each page, from plain comparison of all contents."""
    found = []
    for page_id, html in rows:
        same = [i for i, h in rows if (h or "") == (html or "") and i is not None]
        stored = not same or page_id == max(same) or sum((h or "") == (html or "") for _, h in rows) == 1
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found.append((page_id, len(data), digest, "response" if stored else "revisit", None if stored else max(same)))
    return sorted(found, key=repr)


def pages_of(spark, folder):
    rows = page_records(read_archives(spark, folder)).collect()
    assert {r.problem for r in rows} <= {None}
    return sorted((tuple(r)[:5] for r in rows), key=repr)


def test_round_trip_with_odd_pages(spark, scratch):
    texts = ["", None, "a", "a", "\r\n\r\n", "é\0€" * 9, "<p>" * 200_000, "a", None, "WARC/1.1\r\n"] + [
        f"<html><title>page {i % 150}</title><body>" + "word " * (i % 150) for i in range(300)]
    pages = [("clash", i, None if i == 3 else f"https://pages.example/{i}\r\n", t) for i, t in enumerate(texts)]
    pages += [("clash", None, "", "no id"), ("clash", None, "", "a"), ("clash", 7, "", "a"), ("clash", 7, "", "b")]
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{scratch}/a", archive_bytes=2_000)
    assert len(glob.glob(f"{scratch}/a/part*")) > 3
    assert pages_of(spark, f"{scratch}/a") == expected([(p[1], p[3]) for p in pages])
    stored = {r.payload.decode() for r in read_archives(spark, f"{scratch}/a").where("record_type = 'response'").collect()}
    assert stored == {p[3] or "" for p in pages}
    urls = {r.record_id: r.target_uri for r in read_archives(spark, f"{scratch}/a").collect()}
    assert urls["urn:page:3"] is None and urls["urn:page:9"] == "https://pages.example/9%0D%0A"


def test_shuffled_join_gives_the_same(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidewater.llm.web_archives.MOST_GROUPS", 1)
    pages = [("", i, "", f"text {i % 7}") for i in range(40)]
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/a")
    assert pages_of(spark, f"{scratch}/a") == expected([(p[1], p[3]) for p in pages])


def test_plain_decoder_reads_the_archives(spark, odd, scratch):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    write_archives(pages, f"{scratch}/a")
    text = b""
    for path in glob.glob(f"{scratch}/a/part*"):
        data = open(path, "rb").read()
        magic, size = struct.unpack("<II", data[:8])
        assert magic == DICTIONARY_FRAME
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
        text += decoder.stream_reader(io.BytesIO(data[8 + size:]), read_across_frames=True).read()
    assert text.count(b"\r\nWARC-Record-ID: ") == pages.count()
    assert all((r.html or "").encode() in text for r in pages.collect())


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").collect() == []


def record(length=None, kind="resource", digest=None, first="WARC/1.0"):
    """A small made-up record."""
    fields = [first, f"WARC-Type: {kind}", "WARC-Record-ID: <urn:x:1>", "WARC-Date: 2020-01-01T00:00:00Z",
              "WARC-Payload-Digest: " + (digest or "sha1:" + payload_digest(b"body")),
              "Content-Length: " + str(4 if length is None else length)]
    return "\r\n".join(fields).encode() + b"\r\n\r\nbody\r\n\r\n"


def test_archives_of_others_and_damage(spark, scratch):
    words = zstandard.ZstdCompressionDict(b"WARC-Record-ID: WARC-Date: WARC-Payload-Digest: Content-Length: " * 9)
    packed = zstandard.ZstdCompressor().compress(words.as_bytes())
    plain = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
    streamed = plain.compressobj()  # frames of streams do not say how long their content is
    frames = [streamed.compress(record()) + streamed.flush(), plain.compress(record(digest="md5:ab")),
              plain.compress(record(length=5)), plain.compress(record(digest="sha1:AAAA")),
              plain.compress(record(first="HTTP/1.1")), plain.compress(b"no header"), plain.compress(b"x\r\nno name\r\n\r\n")]
    spoiled = bytearray(plain.compress(record()))
    spoiled[-1] ^= 1
    data = struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed + b"".join(frames) + spoiled + frames[0]
    for name, content in {"whole": data, "cut": data[:-9], "text": b"not an archive", "empty": b""}.items():
        with open(f"{scratch}/{name}.warc.zst", "wb") as file:
            file.write(content)
    found = {}
    for r in read_archives(spark, scratch).orderBy("archive", "offset").collect():
        found.setdefault(r.archive.rsplit("/")[-1].split(".")[0], []).append((r.record_id, r.problem))
    good = ("urn:x:1", None)
    assert [w == good for w in found["whole"]] == [True, True] + [False] * 6 + [True]
    assert [w[1] for w in found["whole"]][2:5] == ["length of the record is wrong", "digest of the payload is wrong",
                                                   "not a WARC record"]
    assert found["cut"][:-1] == found["whole"][:-1] and "cannot be read" in found["cut"][-1][1]
    assert len(found["text"]) == 1 and "empty" not in found


def test_all_pages(spark, odd):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    assert sorted((tuple(r)[:5] for r in archived_pages(spark, odd).collect()), key=repr) == expected(rows)

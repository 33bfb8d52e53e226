"""Writes web pages to compressed WARC archives and reads such archives.

An archive is a series of Zstandard frames, one for each record.  A leading
skippable frame holds the dictionary that all of its records are compressed
with, so that even short pages compress well and each can be read alone.
Records with equal payloads are stored once; the others refer to that record.

Spark's own text writer commits the archives, so any file system that Spark can
write to will do, and a repeated task leaves no half archive.  What it puts
between two rows is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # magic 0x184D2A50 and size 0
SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.DOTALL)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8_000_000, 65_536
CHUNK = 65_536
READ_AT_ONCE = 16_000_000
REQUIRED = {"warc-type", "warc-record-id", "warc-date", "content-length"}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """A response, or a revisit of the record `original`, which has the headers of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:record:{quote(record_id)}>", "WARC-Date": date}
    if uri is not None:
        headers["WARC-Target-URI"] = quote(uri, safe="%/:=&?~#+!$,;'@()*[]")
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:record:{quote(original)}>", "WARC-Profile": SAME_PAYLOAD}
    block = http if original is not None else http + payload
    headers |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the samples have in common, or none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes a record for every row of `pages` (record_id, uri, payload) to a new folder, an archive for each task.

    Of records with the same payload of at least `least_bytes`, the one with
    the greatest record_id is a response and the others revisit it; repeated
    ids with that payload are all responses.  A NULL payload is an empty one,
    a NULL uri is left out, other columns are ignored.  The dictionary of an
    archive is trained on its first records (SAMPLE_RECORDS, SAMPLE_BYTES).  An
    empty table gives archives without records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pages.select("record_id", "uri", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    long_enough = rows.where(F.length("payload") >= least_bytes)
    repeated = long_enough.groupBy("digest").agg(F.max("record_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    original = F.when(~F.col("record_id").eqNullSafe(F.col("original")), F.col("original").cast("string"))
    records = rows.join(repeated, "digest", "left").select(F.coalesce(F.col("record_id").cast("string"), F.lit("")).alias("id"), "uri", "payload", original.alias("original"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written = (record(*row, date) for batch in batches for row in batch[["id", "uri", "payload", "original"]].itertuples(index=False))
        samples, size = [], 0
        for one in islice(written, SAMPLE_RECORDS):
            samples.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        shared = trained(samples)
        if shared is not None:
            body = shared.as_bytes()
            yield pd.DataFrame({"frame": [DICTIONARY_MAGIC + len(body).to_bytes(4, "little") + body]})
        pack = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        frames, size = [], 0
        for one in chain(samples, written):
            frames.append(pack.compress(one))
            size += len(frames[-1])
            if size >= READ_AT_ONCE:
                yield pd.DataFrame({"frame": frames})
                frames, size = [], 0
        yield pd.DataFrame({"frame": frames})

    compressed = records.mapInPandas(archive, "frame binary")
    compressed.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def frames(data: memoryview) -> Iterator[tuple[int, bytes]]:
    """Place and content of each compressed frame, decoded with the dictionary that may stand first."""
    at, shared = 0, None
    while at < len(data):
        if SKIPPABLE.match(data, at):
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ValueError(f"the frame at byte {at} is cut off")
            if at == 0 and data[:4] == DICTIONARY_MAGIC:
                body = bytes(data[8 : 8 + size])
                if body[:4] == zstandard.FRAME_HEADER:
                    body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                shared = zstandard.ZstdCompressionDict(body)
            at += 8 + size
            continue
        unpack, begin, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), at, []
        while not unpack.eof:
            if at >= len(data):
                raise ValueError(f"the frame at byte {begin} is cut off")
            parts.append(unpack.decompress(data[at : at + CHUNK]))
            at += len(data[at : at + CHUNK])
        at -= len(unpack.unused_data)
        yield begin, b"".join(parts)


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8").split("\r\n")
    return {name.strip().lower(): value.strip() for name, value in (line.split(":", 1) for line in lines if line)}


def parsed(data: bytes) -> tuple:
    """Type, id, uri, date, id referred to, digest, size and content of the payload of a record; fails if it contradicts itself."""
    head, split, rest = data.partition(b"\r\n\r\n")
    version, _, head = head.partition(b"\r\n")
    if not split or not re.fullmatch(rb"WARC/1\.[01]", version):
        raise ValueError("not a WARC record")
    header = fields(head)
    if missing := REQUIRED - header.keys():
        raise ValueError(f"no {', '.join(sorted(missing))}")
    length = int(header["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}, but the block has {len(rest) - 4} bytes")
    payload, size, kind = rest[:length], length, header["warc-type"]
    if header.get("content-type", "").startswith("application/http"):
        http, split, payload = payload.partition(b"\r\n\r\n")
        if not split:
            raise ValueError("its HTTP header does not end")
        size = int(fields(http.partition(b"\r\n")[2]).get("content-length", len(payload)))
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"its HTTP header announces {size} bytes of payload, but there are {len(payload)}")
    digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if digest and kind != "revisit" and digest != payload_digest(payload):
        raise ValueError("its payload has another digest")
    bare = lambda name: header[name].strip("<>") if name in header else None
    return kind, bare("warc-record-id"), bare("warc-target-uri"), header["warc-date"], bare("warc-refers-to"), digest, size, None if kind == "revisit" else payload


COLUMNS = {"record_type": "string", "record_id": "string", "uri": "string", "date": "string", "refers_to": "string", "payload_digest": "string", "payload_bytes": "long", "payload": "binary"}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in `folder`, with the columns COLUMNS; without `payloads`, all but the last.

    Lengths, HTTP sizes and payload digests are checked, and a damaged archive
    fails the read with its name and the place of the record.  Revisits have the
    size and digest of the payload they refer to, but no payload.  A task holds
    one archive in memory.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                begin = 0
                try:
                    for begin, data in frames(memoryview(content)):
                        rows.append(parsed(data)[: len(names)])
                        size += len(data) * payloads
                        if size >= READ_AT_ONCE or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as e:
                    raise ValueError(f"{path}, record at byte {begin}: {e}") from e
        yield pd.DataFrame(rows, columns=names)

    names = list(COLUMNS) if payloads else list(COLUMNS)[:-1]
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(records, ", ".join(f"{n} {COLUMNS[n]}" for n in names))

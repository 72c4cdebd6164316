"""Web archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own. The reader's tasks scan byte ranges of
the files for gzip's first bytes, accept a place only if a WARC header can be
decoded there, and own the records that start inside their range.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.session import new_work_dir, saved

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, " \
         "payload_digest string, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, url, html, bytes, digest, refers_to): which payloads an earlier page already has."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("bytes"),
                         F.sha2(html, 256).alias("digest"))
    first = known.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    return known.join(first, "digest", "left").select(
        "page_id", "url", "html", "bytes", "digest",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def record(page: dict) -> bytes:
    """One gzip member with a response, or with a revisit that has no payload."""
    payload = page["html"].encode()
    again = page["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
            + f"Content-Length: {len(payload)}\r\n\r\n".encode() + (b"" if again else payload)
    fields = [("WARC-Type", "revisit" if again else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", quote(page["url"], safe="%:/?#[]@!$&'()*+,;=~")))
    if again:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every row of (page_id, url, html) to archives; returns their (path, bytes).

    Of equal payloads of 100 bytes or more the smallest page id is a response and
    the others, also those without an id, are revisits of it. Null
    html is an empty payload. Repeated rows give a record each, and an empty table
    gives no file. Other columns are ignored. Each task writes
    one file of a new name, and only files of finished tasks are returned, so a
    repeated task does no harm. ``folder`` must be open to all executors; without
    it a new one below the session's shared folder is used.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = open_place(folder)
        store.create_dir(place, recursive=True)
        name, out, size = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                out = out or store.open_output_stream(f"{place}/{name}", compression=None)
                size += out.write(record({c: batch.column(c)[row].as_py() for c in batch.schema.names}))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return saved(mark_revisits(pages).mapInArrow(run, "path string, bytes long"))


def open_place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and place of a path; Hadoop's names for S3 count as s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def members(file, size: int, start: int, stop: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in [start, stop)."""
    at, window, base = start, b"", start

    def fill(place: int, length: int) -> None:
        nonlocal window, base
        if place < base or place + length > base + len(window):
            file.seek(place)
            window, base = file.read(max(length, READ)), place

    while at < min(stop, size):
        fill(at, len(MAGIC))
        found = window.find(MAGIC, at - base)
        if found < 0:
            at = max(at + 1, base + len(window) - len(MAGIC) + 1)
            continue
        at = base + found
        if at >= stop:
            return
        unpack, place, parts, good = zlib.decompressobj(31), at, [], False
        try:
            while not unpack.eof and place < size:
                fill(place, 1)
                piece = window[place - base:]
                parts.append(unpack.decompress(piece))
                place += len(piece) - len(unpack.unused_data)
                if not good and sum(map(len, parts)) >= 5:
                    good = b"".join(parts)[:5] == b"WARC/"
                    if not good:
                        break
        except zlib.error:
            good = False
        if good and unpack.eof:
            yield b"".join(parts)
            at = place
        else:
            at += 1


def parse(raw: bytes) -> dict:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    again = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not again and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")

    def number(name: str) -> int | None:
        text = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(text) if text else None

    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": length, "payload_digest": digest, "payload": None if again else payload}


def read_archives(files: DataFrame, split_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``files`` (path, bytes), read in ranges of ``split_bytes``.

    Payloads are checked against their digests. A revisit's payload is null, its
    length and digest are those of the full payload. ``payloads=False`` leaves
    them out of the result.
    """
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    ranges = files.select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
        .alias("start"))
    tasks = ranges.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, place = open_place(part["path"])
                rows, held = [], 0
                with store.open_input_file(place) as file:
                    for raw in members(file, part["bytes"], part["start"], part["start"] + split_bytes):
                        row = parse(raw)
                        rows.append({n: row[n] for n in names})
                        held += len(raw) if payloads else 200
                        if held > 4 * READ:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                       for n, t in (x.split() for x in schema.split(", "))])
    return ranges.repartition(max(1, tasks)).mapInArrow(run, schema)

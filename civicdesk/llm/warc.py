"""Archive web pages as WARC files, with a two-level index for lookups by URL.

Each page is one compressed record. Of pages with equal payloads the one with
the smallest `page_id` is stored as a response; the others are revisit records
that refer to it and hold no payload. The index sorts all captures by URL with
the host reversed, so a site's pages lie together, and keeps them in
compressed blocks. A small directory names each block's first and last key: a
lookup picks the block there, finds the key in it by binary search, and then
reads only the record's own bytes.

A null or empty `html` is an empty payload. Pages without a URL have an empty
key and no target in their record. Rows that repeat a `page_id` are each
archived. An empty table gives no files.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.storage import new_file, open_input, open_output, output_folder, read_range
from civicdesk.llm.words import chunks
from civicdesk.session import staged

FILE_BYTES = 1 << 30
STRETCH_BYTES = 4 << 20
BLOCK_LINES = 3_000

CAPTURE_SCHEMA = "key string, page_id long, path string, offset long, length long"
_DIRECTORY_SCHEMA = "part int, number int, first_key string, last_key string, path string, offset long, length long, record_bytes long"
_RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP = 31


def url_key(url: str | None) -> str:
    """A URL's sort key: host parts in reverse, then path and query; without scheme, user, port 80 or 443, and fragment."""
    if not url:
        return ""
    rest = url.split("#", 1)[0]
    rest = rest.split("://", 1)[-1]
    cut = min((at for mark in "/?" if (at := rest.find(mark)) >= 0), default=len(rest))
    host, path = rest[:cut].rpartition("@")[2].lower(), rest[cut:] or "/"
    name, colon, port = host.partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if colon and port not in ("80", "443", "") else "") + ")" + path


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    revisit = first is not None and first != page_id
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{first}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _urn(value: str | None) -> int | None:
    text = value.rstrip(">").rpartition(":")[2] if value else "None"
    return None if text == "None" else int(text)


def parse_record(data: bytes) -> dict:
    """The fields and payload of one compressed record; a payload that differs from its digest raises."""
    fields, body = _headers(zlib.decompress(data, _GZIP))
    http, payload = _headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} fails its digest")
    return {
        "page_id": _urn(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": len(payload) if response else int(http["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _urn(fields.get("WARC-Refers-To")),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for every row of `page_id`, `url`, `html`; returns where each capture lies."""
    spark = pages.sparkSession
    folder = output_folder(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = named.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written out, so that the join can split the pages of a payload that very many share.
    repeated = staged(repeated, "payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, offset = "", None, 0
        for batch in batches:
            for part in chunks(batch, "html"):
                rows = []
                for row in part.to_pylist():
                    if file is None or offset >= FILE_BYTES:
                        if file is not None:
                            file.close()
                        path, offset = new_file(folder, ".warc.gz"), 0
                        file = open_output(path)
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    data = _record(row["page_id"], row["url"], row["html"].encode(), digest, row["first"], date)
                    file.write(data)
                    rows.append((url_key(row["url"]), row["page_id"], path, offset, len(data)))
                    offset += len(data)
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "page_id", "path", "offset", "length"])
        if file is not None:
            file.close()

    return staged(named.join(repeated, "digest", "left").mapInArrow(write, CAPTURE_SCHEMA), "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Sort captures by key into compressed blocks; returns the directory of blocks."""
    folder = output_folder(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, waiting = TaskContext.get().partitionId(), [], []
        path, file, offset = "", None, 0

        def flush(lines: list[dict]) -> None:
            nonlocal path, file, offset
            if file is None:
                path = new_file(folder, ".idx")
                file = open_output(path)
            data = zlib.compress("\n".join(json.dumps([*line.values()]) for line in lines).encode())
            file.write(data)
            rows.append({"part": part, "number": len(rows), "first_key": lines[0]["key"], "last_key": lines[-1]["key"], "path": path, "offset": offset, "length": len(data), "record_bytes": sum(line["length"] for line in lines)})
            offset += len(data)

        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= BLOCK_LINES:
                flush(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            flush(waiting)
        if file is not None:
            file.close()
        if rows:
            whole = pa.RecordBatch.from_pylist(rows)
            yield whole.set_column(0, "part", whole["part"].cast(pa.int32())).set_column(1, "number", whole["number"].cast(pa.int32()))

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return staged(ordered.mapInArrow(write, _DIRECTORY_SCHEMA), "capture-directory")


def read_block(path: str, offset: int, length: int) -> list[list]:
    """The captures of one index block, in order of key."""
    return [json.loads(line) for line in zlib.decompress(read_range(path, offset, length)).decode().split("\n")]


def lookup(directory: DataFrame, url: str) -> DataFrame:
    """The records of every capture of a URL with their payloads; tasks search the index blocks that may hold it."""
    key = url_key(url)
    blocks = directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("path", "offset", "length")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for block in batch.to_pylist():
                lines = read_block(block["path"], block["offset"], block["length"])
                first = bisect.bisect_left(lines, key, key=lambda line: line[0])
                last = bisect.bisect_right(lines, key, key=lambda line: line[0])
                for line in lines[first:last]:
                    yield pa.RecordBatch.from_pylist([parse_record(read_range(*line[2:]))], schema=pa.schema([*zip(names, kinds)]))

    listed = blocks.repartition(max(1, blocks.count()), "path", "offset")
    return listed.mapInArrow(records, f"{_RECORD_SCHEMA}, payload binary")


def read_archives(directory: DataFrame) -> DataFrame:
    """Every record the index lists, read from the archives and checked; each file is read front to back."""
    blocks, size = directory.agg(F.count("*"), F.coalesce(F.sum("record_bytes"), F.lit(0))).first()

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = [*zip(*read_block(row["path"], row["offset"], row["length"]))]
                kinds = [pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[2:], kinds)], ["path", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, file = row["path"], open_input(row["path"])
                record = parse_record(file.read_at(row["length"], row["offset"]))
                record.pop("payload")
                rows.append(record)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*zip(names, kinds)]))

    listed = directory.select("path", "offset", "length").repartition(max(1, blocks), "path", "offset")
    placed = listed.mapInArrow(captures, "path string, offset long, length long")
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    # A fixed number, as the rows are few bytes that stand for whole records.
    ordered = placed.repartition(1 + size // (2 * STRETCH_BYTES), "path", stretch).sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(records, _RECORD_SCHEMA)

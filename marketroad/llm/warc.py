"""Writing web captures as WARC archives and reading them back.

Long records are stored in segments: a first record and continuation records
that name its id, number the parts and end with the total length. The reader
groups the parts by that id, puts them in order, checks the length, and undoes
the chunked transfer framing of the HTTP message. Payloads that several pages
share are stored once; the other pages' records refer to that one.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_columns

#: Bytes of HTTP message in one record, and of payload in one transfer chunk.
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
#: Payloads from this size on are stored once.
SHARED_FROM_BYTES = 1000
#: Records in one archive file. A reading task holds one compressed file.
RECORDS_PER_FILE = 4000

END_OF_RECORD = "\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def segments(message: bytes, size: int = SEGMENT_BYTES) -> list[bytes]:
    """``message`` in parts of at most ``size`` bytes that never cut a UTF-8 character, so an archive is text."""
    parts, at = [], 0
    while at < len(message) or not parts:
        end = min(len(message), at + size)
        while end < len(message) and message[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(message[at:end])
        at = end
    return parts


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in the chunked transfer framing of HTTP/1.1."""
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in segments(payload, size) if part) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; extensions and trailers are dropped. Raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if at > len(body):
            raise ValueError("a chunk is cut short")
        parts.append(body[at - size - 2 : at - 2])


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP message without its transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    coded = any(
        line.lower().startswith(b"transfer-encoding:") and b"chunked" in line.lower() for line in head.split(b"\r\n")
    )
    return unchunked(body) if coded else body


def _record(kind: str, name: str, block: bytes, **fields: object) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"{key.replace('_', '-')}: {value}" for key, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]) + block.decode()


def _page_records(page: object, url: str | None, digest: str, owner: object, html: str | None, segment: int) -> Iterator[str]:
    name = f"urn:page:{page}"
    coded = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    about = {"WARC_Target_URI": None if url is None else "".join(url.split()), "WARC_Payload_Digest": coded}
    if owner is not None and owner != page:
        yield _record(
            "revisit", name, b"", **about, WARC_Refers_To=f"<urn:page:{owner}>",
            WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        )
        return
    message = _HTTP + chunked((html or "").encode())
    first, *more = segments(message, segment)
    yield _record("response", name, first, **about, WARC_Segment_Number=1 if more else None)
    for number, part in enumerate(more, 2):
        total = len(message) if number == len(more) + 1 else None
        yield _record(
            "continuation", f"{name}:{number}", part, WARC_Segment_Origin_ID=f"<{name}>",
            WARC_Segment_Number=number, WARC_Segment_Total_Length=total,
        )


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to ``path``, a new folder, as gzipped WARC files.

    Of the pages with equal payloads of ``SHARED_FROM_BYTES`` or more, the one
    with the largest id is stored and the others are revisits of it. A NULL
    html is an empty payload, a NULL url is left out, and rows without an id
    can't be named in an archive: they raise an error. Rows that repeat an id
    must be whole copies.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    page = F.when(F.col("page_id").isNull(), F.raise_error(F.lit("a page has no page_id"))).otherwise(F.col("page_id"))
    rows = pages.select(page.alias("page_id"), "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    owners = (
        rows.where(F.col("size") >= SHARED_FROM_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("_digest"), "owner")
    )
    # The owners join on ids, so pages' texts stay where they are read.
    revisits = rows.select("page_id", "digest", "size").where(F.col("size") >= SHARED_FROM_BYTES).join(
        owners, F.col("digest") == F.col("_digest")
    ).select(F.col("page_id").alias("_page"), "owner").distinct()
    ready = rows.join(revisits, F.col("page_id") == F.col("_page"), "left").select(
        "page_id", "url", "digest", "owner", F.when(F.col("owner").isNull() | (F.col("owner") == F.col("page_id")), F.col("html"))
    )

    def run(batches):
        for columns in batches:
            yield [[record for row in zip(*columns, strict=True) for record in _page_records(*row, segment_bytes)]]

    (
        map_columns(ready, run, "value string")
        .write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError("a record is cut short")
        yield fields, block


def _bare(name: str | None) -> str | None:
    return name.strip("<>") if name else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the gzipped WARC files under ``path``.

    Returns ``record_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (a record id, for revisits) and ``payload``. Segmented
    records are put together; one with missing parts or the wrong total length
    raises an error. A revisit has no payload of its own (NULL).
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def run(batches):
        for (contents,) in batches:
            for content in contents:
                rows, held = [], 0
                for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    kind, number = fields["warc-type"], int(fields.get("warc-segment-number", 0))
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    whole = kind == "response" and not number
                    rows.append((
                        _bare(fields.get("warc-segment-origin-id") or fields["warc-record-id"]),
                        fields.get("warc-target-uri"), kind, _bare(fields.get("warc-refers-to")), number,
                        int(fields.get("warc-segment-total-length", 0)) or None,
                        http_payload(block) if whole else None if kind == "revisit" else block,
                    ))
                    held += len(block)
                    if held > 1 << 23:
                        yield list(map(list, zip(*rows, strict=True)))
                        rows, held = [], 0
                if rows:
                    yield list(map(list, zip(*rows, strict=True)))

    records = map_columns(
        files, run,
        "record_id string, url string, record_type string, refers_to string, number int, total long, payload binary",
    )
    whole = records.where("number = 0").select("record_id", "url", "record_type", "refers_to", "payload")
    part = F.struct("number", "payload")
    grouped = records.where("number > 0").groupBy("record_id").agg(
        F.max("url").alias("url"), F.max("total").alias("total"), F.sort_array(F.collect_set(part)).alias("parts")
    )

    def join(batches):
        for ids, urls, totals, parts in batches:
            payloads = []
            for name, total, own in zip(ids, totals, parts, strict=True):
                message = b"".join(p["payload"] for p in own)
                if [p["number"] for p in own] != list(range(1, len(own) + 1)) or len(message) != total:
                    raise ValueError(f"the segments of {name} don't add up to {total} bytes")
                payloads.append(http_payload(message))
            yield [ids, urls, ["response"] * len(ids), [None] * len(ids), payloads]

    joined = map_columns(
        grouped, join, "record_id string, url string, record_type string, refers_to string, payload binary"
    )
    return whole.unionByName(joined)

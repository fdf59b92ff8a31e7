"""Write pages as web archives, and assemble their records into one row per capture.

A capture has a request, a response and a metadata record. Request and metadata name the response in WARC-Concurrent-To.
Pages with equal payloads share one response; the others become revisit records that refer to it and carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import sql_type, stored

#: Two line ends close a record. Spark's text files write and split at them; headers' lengths tell where records end.
RECORD_END = "\r\n\r\n"
BLANK = re.compile(r"[\x00-\x20\x7f]")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, url: str, block: str, headers: dict[str, str]) -> str:
    own = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, **headers, "Content-Length": str(len(block.encode()))}
    return "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in own.items()) + "\r\n" + block


def capture_records(page_id, url: str | None, html: str | None, refers_to, size: int, digest: str) -> list[str]:
    """The records of one page. Its response holds the payload, unless it revisits another page's."""
    url = BLANK.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    name = lambda page, kind: uuid.uuid5(uuid.NAMESPACE_URL, f"{kind}:{page}").urn
    own = name(page_id, "response")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is None:
        answer = record("response", own, url, head + (html or ""), http)
    else:
        answer = record("revisit", own, url, head, http | {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{name(refers_to, 'response')}>"})
    fields = "".join(f"{k}: {v}\r\n" for k, v in (("page", page_id), ("refers-to-page", refers_to)) if v is not None)
    together = {"WARC-Concurrent-To": f"<{own}>"}
    return [
        record("request", name(page_id, "request"), url, "GET / HTTP/1.1\r\n\r\n", together | {"Content-Type": "application/http; msgtype=request"}),
        answer,
        record("metadata", name(page_id, "metadata"), url, fields, together | {"Content-Type": "application/warc-fields"}),
    ]


def write_archives(pages: DataFrame, path: str, least: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write gzip archives. Of pages with equal payloads of at least ``least`` bytes, the one with the largest id keeps it.

    A null payload counts as empty. Rows that repeat an id describe one capture.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = named.where(F.octet_length("html") >= least).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select("digest", "keeper"))  # joined anew, so that a very common payload can be split
    joined = named.join(shared, "digest", "left").select("page_id", "url", "html", F.expr("CASE WHEN page_id < keeper THEN keeper END").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in zip(*batch.columns, strict=True):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                payload = html.encode()
                records += capture_records(page_id, url, html, refers_to, len(payload), digest_of(payload))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    joined.mapInArrow(run, "value string").write.options(compression="gzip", lineSep=RECORD_END).text(path)


def parse_headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, found, value in (line.partition(":") for line in lines[1:]) if found}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record: kind, record_id, concurrent_to, refers_to, url, payload_digest, payload_bytes, fields and payload.

    Compressed archives aren't split, so a task sees a file's pieces in order. It joins them until a record has the length
    that its header gives, so payloads may hold blank lines or even whole records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = RECORD_END.encode()
        headers, parts, have, needed = None, [], 0, 0
        for batch in batches:
            rows = []
            for value in batch.column(0):
                parts += [value.as_py(), end]
                have += len(parts[-2]) + len(end)
                while have >= needed:
                    data = b"".join(parts)
                    if headers is None:
                        head, found, data = data.lstrip(b"\r\n").partition(end)
                        if not found:
                            parts, have = [head], len(head)
                            break
                        headers = parse_headers(head)
                        needed = int(headers.get("content-length", 0))
                    else:
                        rows.append(parsed(headers, data[:needed]))
                        data = data[needed:]
                        headers, needed = None, 0
                    parts, have = [data], len(data)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(name, pa.string()) for name in ("kind", "record_id", "concurrent_to", "refers_to", "url", "payload_digest")] + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    text = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("value").cast("binary"))
    return text.mapInArrow(run, "kind string, record_id string, concurrent_to string, refers_to string, url string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def parsed(headers: dict[str, str], block: bytes) -> dict:
    kind = headers.get("warc-type")
    row = {"kind": kind, "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"), "url": headers.get("warc-target-uri")}
    if kind == "metadata":
        row["fields"] = list(parse_headers(b"\r\n" + block).items())
    elif kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        row |= {"payload_bytes": int(parse_headers(head).get("content-length", 0)), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:")}
        if kind == "response":
            row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest_of(payload)}
    return row


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its id, the nested request, response and metadata, and the payload.

    A record without WARC-Concurrent-To stands for itself. Missing records are null.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    answer = F.col("kind").isin("response", "revisit")
    first = lambda when, value: F.first(F.when(when, value), ignorenulls=True)
    return records.groupBy(capture.alias("capture_id")).agg(
        first(F.col("kind") == "request", F.struct("record_id", "url")).alias("request"),
        first(answer, F.struct("kind", "record_id", "refers_to", "url", "payload_digest", "payload_bytes")).alias("response"),
        first(F.col("kind") == "metadata", F.struct("record_id", "fields")).alias("metadata"),
        first(answer, F.col("payload")).alias("payload"),
    )

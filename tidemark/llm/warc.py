"""WARC archives: write captures, read records, and put each capture's records together.

A capture is written as three gzip members: the request, the response (or a revisit record if
an earlier capture has the same payload) and a metadata record with the page's id and payload
size. Request and metadata name the response in ``WARC-Concurrent-To``. Reading goes the other
way: records are streamed from the archives, grouped by the response that they belong to, and
come out as one nested row per capture.

Rows and odd input:

* a NULL payload counts as empty; a NULL URL becomes an empty one, with no request line's path;
* payloads under ``revisit_bytes`` are always responses; of longer equal ones that with the
  smallest id is the response and the others revisit it;
* a repeated row (same id, same payload) is one capture;
* records that name no response in the archives form a capture without one;
* an empty table gives no archives and an empty result; other columns are not written.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.sources.storage import open_input, open_output

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, uri string, date string, payload_digest string, "
          "payload_bytes long, fields map<string,string>, payload binary")


def _record(kind: str, record_id: str, headers: dict[str, str], content: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(content)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n") + packer.flush()


def _capture(key: int | None, first: int | None, url: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """The three records of a capture; ``first`` is the id of an earlier capture that it revisits."""
    name = f"urn:capture:{'' if key is None else key}:{digest[:32]}"
    uri = " ".join((url or "").split())
    common = {"WARC-Target-URI": uri, "WARC-Date": date}
    host, _, path = uri.partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    told = common | {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is None:
        answer = _record("response", name, told, http + payload)
    else:
        answer = _record("revisit", name, told | {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:capture:{first}:{digest[:32]}>"}, http)
    fields = f"capture-id: {'' if key is None else key}\r\npayload-bytes: {len(payload)}\r\n".encode()
    joined = common | {"WARC-Concurrent-To": f"<{name}>"}
    return (_record("request", f"{name}:request", joined | {"Content-Type": "application/http; msgtype=request"}, request) + answer
            + _record("metadata", f"{name}:metadata", joined | {"Content-Type": "application/warc-fields"}, fields))


def write_captures(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   revisit_bytes: int = 100, file_bytes: int = 1 << 30) -> DataFrame:
    """Write all pages to archives in ``folder``. Returns the list of archives (``file``), which
    is also stored there; it names only those of tasks that succeeded."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    first = (rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, size = [], None, 0
        for batch in text_slices(batches, "payload"):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    done.append(f"{folder}/captures-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz")
                    out, size = open_output(done[-1]), 0
                key, earlier, link, digest, content = row
                data = _capture(key, None if earlier == key else earlier, link, digest, content, date)
                out.write(data)
                size += len(data)
                if size >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(done)], names=["file"])

    joined = rows.join(first, "digest", "left").select("id", "first", "url", "digest", "payload")
    joined.mapInArrow(write, "file string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("file string").parquet(f"{folder}/archives")


def records_in(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content) of each record of an unpacked archive; header names in lower case."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _row(headers: dict[str, str], content: bytes, with_payload: bool) -> tuple:
    kind = headers.get("warc-type")
    name = lambda key: headers[key].strip("<>") if key in headers else None
    digest, size, fields, payload = None, None, None, None
    if "warc-payload-digest" in headers:
        digest = headers["warc-payload-digest"].partition(":")[2]
    if kind == "response":
        payload = content.partition(b"\r\n\r\n")[2]
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if digest is not None and headers["warc-payload-digest"].startswith("sha256:") and digest != found:
            raise ValueError(f"the payload of {name('warc-record-id')} is damaged")
        digest = found
    elif kind == "metadata":
        fields = [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in content.decode("utf-8", "replace").splitlines()) if k.strip()]
    return (kind, name("warc-record-id"), name("warc-concurrent-to"), name("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"),
            digest, size, fields, payload if with_payload else None)


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed in the column ``file``, one archive after another in a
    task, record by record."""
    types = [pa.string()] * 7 + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [part.split()[0] for part in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_input(path) as source:
                    packed = source.read(2) == b"\x1f\x8b"
                    source.seek(0)
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=source) if packed else source, 1 << 20)
                    rows, size = [], 0
                    for headers, content in records_in(stream):
                        rows.append(_row(headers, content, with_payload))
                        size += 500 + with_payload * len(content)
                        if size > 4 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    return archives.select("file").repartition(max(1, archives.count()), "file").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit), ``request`` and ``metadata`` records,
    each a struct or NULL, found through the identifiers in ``WARC-Concurrent-To``."""
    answers = F.col("type").isin("response", "revisit", "resource")
    response = F.struct("record_id", "type", "refers_to", "uri", "date", "payload_digest", "payload_bytes", "payload")
    request = F.struct("record_id", "uri", "date")
    metadata = F.struct("record_id", F.array_sort(F.map_entries("fields")).alias("fields"))
    grouped = (records.where(answers | F.col("type").isin("request", "metadata"))
               .groupBy(F.when(answers, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("capture"))
               .agg(F.max(F.when(answers, response)).alias("response"), F.max(F.when(F.col("type") == "request", request)).alias("request"),
                    F.max(F.when(F.col("type") == "metadata", metadata)).alias("metadata")))
    told = F.struct("metadata.record_id", F.map_from_entries("metadata.fields").alias("fields"))
    return grouped.withColumn("metadata", F.when(F.col("metadata").isNotNull(), told))

"""Web archives: write WARC files and normalise ones compressed as a single stream.

Tools that seek in a ``.warc.gz`` need every record to be a gzip member of its
own.  Archives that were compressed as one stream have to be read from the
start to reach any record.  ``normalise`` inflates such a file once, rewrites
every record as its own member and writes an index of their offsets beside
it.  It holds one record at a time, whatever the size of the file.

``archive_pages`` writes pages as archives of limited size: of pages with equal
content one is stored as a response, the others as revisit records that refer
to it.  Tasks write files under names of their own and report them, so files
of failed attempts are never read.

Odd input: null html is an empty payload; a null url is written as an unknown
URI; repeated page ids keep a record each, and among rows that share the
largest id of equal payloads each is a response; an empty table writes no file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table, shared_uri
from shopstream.session import checkpoint_root, fresh_dir, stored

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 18


def warc_record(fields: dict[str, str], body: bytes) -> bytes:
    """One record: version line, named fields, blank line, body, two line ends."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")


def page_record(page_id: int | None, url: str | None, html: str | None,
                refers_to: int | None, date: str) -> bytes:
    """The response record of a page, or its revisit record if it refers to another page.

    ``date`` is when the page was archived, as ``YYYY-MM-DDThh:mm:ssZ``.
    """
    payload = (html or "").encode("utf-8", "surrogatepass")
    url = "".join(c if c > " " else "%20" for c in url or "urn:unknown")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
        return warc_record(fields, head % len(payload))
    return warc_record(fields, head % len(payload) + payload)


class _Inflated:
    """Forward-only reader of a gzip stream of one or more members."""

    def __init__(self, source: BinaryIO):
        self.source, self.inflate, self.ready, self.rest = source, None, bytearray(), b""

    def _more(self) -> bool:
        data = self.rest or self.source.read(_CHUNK)
        if not data:
            if self.inflate is not None:
                raise EOFError("the compressed stream is cut short")
            return False
        self.inflate = self.inflate or zlib.decompressobj(31)
        self.ready += self.inflate.decompress(data, 1 << 20)
        self.rest = self.inflate.unconsumed_tail
        if self.inflate.eof:
            self.rest, self.inflate = self.inflate.unused_data, None
        return True

    def line(self) -> bytes:
        """Next line with its end; empty at the end of the stream."""
        while (end := self.ready.find(b"\n")) < 0:
            if not self._more():
                end = len(self.ready) - 1
                break
        out = bytes(self.ready[:end + 1])
        del self.ready[:end + 1]
        return out

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self.ready) < size:
            if not self._more():
                raise EOFError("a record is cut short")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields (names in lower case, the last of repeated ones), head as written and body of every record."""
    stream = _Inflated(source)
    while line := stream.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, head = {}, [line]
        while (line := stream.line()).strip():
            head.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, b"".join([*head, line]), stream.take(int(fields["content-length"]))


def normalise(source: BinaryIO, out: BinaryIO, index: BinaryIO) -> int:
    """Rewrite an archive with one gzip member per record; returns the number of records.

    ``index`` gets one JSON line per record: id, type, and the offset and
    length of its member in ``out``.
    """
    offset = count = 0
    for fields, head, body in read_records(source):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = pack.compress(head + body + b"\r\n\r\n") + pack.flush()
        out.write(member)
        index.write((json.dumps({"id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
                                 "offset": offset, "length": len(member)}) + "\n").encode())
        offset += len(member)
        count += 1
    return count


def archive_pages(pages: DataFrame, folder: str, max_bytes: int = 64 << 20,
                  archived: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives compressed as one stream each.

    Records bear the time ``archived``, by default now.
    A new file starts after ``max_bytes`` of records.  Returns the files (path).
    """
    date = (archived or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    stored_once = (keyed.groupBy("digest")
                   .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("digest", "holder"))
    placed = keyed.join(stored_once, "digest", "left").select(
        F.col("page_id").cast("bigint"), "url", "html",
        F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")), F.col("holder"))
        .cast("bigint").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, paths, size = None, [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    pack, size = zlib.compressobj(1, zlib.DEFLATED, 31), 0
                    paths.append(f"{folder}/{name}")
                record = page_record(*row, date)
                out.write(pack.compress(record))
                size += len(record)
                if size >= max_bytes:
                    out.write(pack.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(pack.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return stored(placed.mapInArrow(write, "path string"), "archives")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive of ``files`` (path) into ``folder``; path, index and record count."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                source, name = fs.FileSystem.from_uri(path)
                target, root = fs.FileSystem.from_uri(folder)
                target.create_dir(root, recursive=True)
                new = f"records-{uuid.uuid4().hex}.warc.gz"
                with (source.open_input_stream(name, compression=None) as f,
                      target.open_output_stream(f"{root}/{new}", compression=None) as out,
                      target.open_output_stream(f"{root}/{new}.index", compression=None) as index):
                    n = normalise(f, out, index)
                yield pa.RecordBatch.from_pydict({
                    "path": [f"{folder}/{new}"], "index_path": [f"{folder}/{new}.index"],
                    "n_records": [n]})

    return stored(_one_per_task(files.select("path"))
                  .mapInArrow(rewrite, "path string, index_path string, n_records bigint"),
                  "archives")


def _one_per_task(files: DataFrame) -> DataFrame:
    """Deal a list of files out evenly, so that many tasks share the work."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(max(tasks, files.sparkSession.sparkContext.defaultParallelism))


def read_archives(files: DataFrame) -> DataFrame:
    """Read normalised archives through their indexes.

    Returns page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and html (null for revisits).
    """
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint, html string")
    names = [c.split()[0] for c in schema.split(", ")]

    def page(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path in zip(batch["path"].to_pylist(), batch["index_path"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(fs.FileSystem.from_uri(index_path)[1],
                                             compression=None) as f:
                    entries = [json.loads(line) for line in f.read().splitlines()]
                rows = []
                with store.open_input_stream(name, compression=None) as f:
                    for i, e in enumerate(entries):
                        (fields, _, body), = read_records(io.BytesIO(f.read(e["length"])))
                        head, _, payload = body.partition(b"\r\n\r\n")
                        length = int(head.lower().rpartition(b"content-length:")[2])
                        whole = fields["warc-type"] == "response"
                        if whole and len(payload) != length:
                            raise ValueError(f"damaged record in {path}")
                        rows.append((page(fields["warc-record-id"]), fields["warc-target-uri"], length,
                                     fields["warc-payload-digest"].removeprefix("sha1:"),
                                     fields["warc-type"], page(fields.get("warc-refers-to")),
                                     payload.decode("utf-8", "replace") if whole else None))
                        if len(rows) == 500 or i == len(entries) - 1:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, pa.int64() if k in (0, 2, 5) else pa.string())
                                 for k, c in enumerate(zip(*rows))], names=names)
                            rows = []

    return _one_per_task(files.select("path", "index_path")).mapInArrow(read, schema)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of the corpus, normalise the archives and list their records."""
    folder = shared_uri(spark, fresh_dir(f"{checkpoint_root(spark)}/shopstream/warc"))
    streams = archive_pages(corpus_table(spark, data_dir, "pages", "page_id", "url", "html"),
                            f"{folder}/streams")
    records = read_archives(normalise_archives(streams, f"{folder}/records"))
    return records.drop("url", "html")

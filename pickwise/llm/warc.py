"""WARC archives as a Spark data source, and page archives without repeated payloads.

Reading plans one partition per archive file (``.warc`` or ``.warc.gz``).  Filters for given values of the
columns that come from a record's headers, and for the beginning of ``target_uri``, reach the reader: it
parses the headers first and jumps over the content of records that can't pass.  With the option
``payload=false`` no content is read at all.

Records of every type are read.  The payload is the body of an HTTP message, without its transfer and gzip
coding, or the whole content of other records; revisits have none.  ``payload_bytes`` is its plain size, null
where only reading the payload would tell.  ``payload_digest`` is bare for SHA-256, ``name:value`` for other
algorithms, and null where the archive has none.

Archives written here hold payloads compressed one by one but plain headers, so what is jumped over is never
decompressed.  Digests and sizes are those of the plain payload.

Writing puts one file per task under a hidden name and renames it when the whole write has succeeded,
so repeated or failed tasks leave nothing that a reader would see.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)

from pickwise.session import job_dir, ship_package

#: Payloads of fewer bytes are always written in full.
SHORTEST_REVISIT = 100
_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")
_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])
_FROM_HEADERS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
_BATCH_BYTES = 8 << 20


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str


def _record(row: dict, date: str) -> bytes:
    """One record; a revisit keeps HTTP headers with the payload's size but not the payload."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    body = b"" if row["record_type"] == "revisit" else gzip.compress(payload, 1, mtime=0)
    content = (f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: {len(body)}\r\n"
               f"X-Decoded-Length: {size}\r\n\r\n").encode() + body
    headers = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha256:{row['payload_digest'] or hashlib.sha256(payload).hexdigest()}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(content)}"]
    if row["target_uri"] is not None:
        headers.append("WARC-Target-URI: " + quote(row["target_uri"], safe="".join(map(chr, range(33, 127)))))
    if row["refers_to"] is not None:
        headers += [f"WARC-Refers-To: <{row['refers_to']}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def _headers(stream: _Buffered, size: int | None = None) -> dict[str, str]:
    """Headers up to the blank line or for ``size`` bytes, by lower-case name."""
    found: dict[str, str] = {}
    name, end = "", None if size is None else stream.tell() + size
    while (line := stream.readline(None if end is None else end - stream.tell())).strip():
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:  # a long value goes on
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _number(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("[0-9]+", value) else None


def _unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that isn't, although its headers say so, stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n").match(body, at):
        at = size.end() + int(size[1], 16)
        if at == size.end():
            return b"".join(parts)
        parts.append(body[size.end():at])
        at += 2 if body[at:at + 1] == b"\r" else 1
    return b"".join(parts) if parts and at >= len(body) else body


def _unzipped(body: bytes) -> bytes:
    """The content of gzip members, as far as they are whole; other bodies stay as they are."""
    parts, rest = [], body
    while rest[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else body


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.wanted, self.beginnings = path, payload, {}, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {EqualTo: lambda: [f.value], In: lambda: list(f.value)}.get(type(f), lambda: None)()
            if values is not None and f.attribute in {(name,) for name in _FROM_HEADERS}:
                own = self.wanted.setdefault(f.attribute[0], set(values))
                own &= set(values)
            elif isinstance(f, StringStartsWith) and f.attribute == ("target_uri",):
                self.beginnings.append(f.value)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        where, base = fs.FileSystem.from_uri(self.path)
        files = where.get_file_info(fs.FileSelector(base))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path)
                if f.path.endswith((".warc", ".warc.gz")) and not f.base_name.startswith((".", "_"))]

    def _passes(self, named: dict[str, str | None]) -> bool:
        return (all(named[k] in v for k, v in self.wanted.items())
                and all((named["target_uri"] or "").startswith(b) for b in self.beginnings)
                and (named["target_uri"] is not None or not self.beginnings))

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        where, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with where.open_input_file(partition.path) as raw:
            stream = _Buffered(gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw)
            while stream.skip_blank_lines():
                headers = _headers(stream)
                end = int(headers["content-length"]) + stream.tell()
                bare = lambda name: headers.get(name, "").strip("<>") or None
                named = {"record_id": bare("warc-record-id"), "record_type": bare("warc-type"), "target_uri": bare("warc-target-uri"),
                         "refers_to": bare("warc-refers-to"),
                         "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None}
                if self._passes(named):
                    rows.append(named | self._content(stream, headers, named["record_type"], end))
                    held += len(rows[-1]["payload"] or b"")
                stream.skip(end - stream.tell())
                if held >= _BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _content(self, stream: _Buffered, headers: dict[str, str], kind: str | None, end: int) -> dict:
        """Payload and plain size of the record whose content ends at ``end``."""
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http = _headers(stream, end - stream.tell()) if is_http else {}
        size = _number(http.get("x-decoded-length"))
        if kind == "revisit":
            coded = "content-encoding" in http
            return {"payload": None, "payload_bytes": size if size is not None or coded else _number(http.get("content-length"))}
        chunked = "chunked" in http.get("transfer-encoding", "").lower()
        zipped = "gzip" in http.get("content-encoding", "").lower()
        if not self.payload:
            return {"payload": None, "payload_bytes": size if size is not None or chunked or zipped else end - stream.tell()}
        payload = stream.read(end - stream.tell())
        if chunked:
            payload = _unchunked(payload)
        if zipped:
            payload = _unzipped(payload)
        return {"payload": payload, "payload_bytes": len(payload)}


class _Buffered:
    """Line reads and jumps over a random-access file, with one block in memory."""

    def __init__(self, raw, block: int = 1 << 20) -> None:
        self.raw, self.block, self.data, self.at, self.base = raw, block, b"", 0, 0

    def tell(self) -> int:
        return self.base + self.at

    def _more(self) -> bool:
        new = self.raw.read(self.block)
        self.base, self.data, self.at = self.base + self.at, self.data[self.at:] + new, 0
        return bool(new)

    def readline(self, size: int | None = None) -> bytes:
        """The rest of the line, of at most ``size`` bytes."""
        while (end := self.data.find(b"\n", self.at)) < 0 and (size is None or len(self.data) - self.at < size):
            if not self._more():
                break
        end = len(self.data) if end < 0 else end + 1
        if size is not None:
            end = min(end, self.at + size)
        line, self.at = self.data[self.at:end], end
        return line

    def skip_blank_lines(self) -> bool:
        """Go to the next line with text; false at the end of the file."""
        while True:
            while self.at < len(self.data):
                if self.data[self.at] not in b"\r\n":
                    return True
                self.at += 1
            if not self._more():
                return False

    def read(self, size: int) -> bytes:
        while len(self.data) - self.at < size and self._more():
            pass
        out, self.at = self.data[self.at:self.at + size], self.at + size
        return out

    def skip(self, size: int) -> None:
        if self.at + size <= len(self.data):
            self.at += size
        else:
            self.base, self.data, self.at = self.base + self.at + size, b"", 0
            self.raw.seek(self.base)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, date: str) -> None:
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        where, base = fs.FileSystem.from_uri(self.path)
        where.create_dir(base)
        name = f"{base}/.{uuid.uuid4().hex}.part"
        with where.open_output_stream(name) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(_record(row, self.date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        where, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            folder, _, name = message.path.rpartition("/")
            where.move(message.path, f"{folder}/{name[1:-5]}.warc")

    def abort(self, messages: list[Written | None]) -> None:
        where, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            where.delete_file(message.path)


class WarcSource(DataSource):
    """Options: ``path``, the archive's folder as a URI or absolute path; ``payload``; ``date`` of new records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters passed to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """A record per page; of equal payloads of at least 100 bytes, all but the smallest key are revisits.

    Null pages have an empty payload.  Pages with a null key are responses unless another page has the
    same payload.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(F.col(key).alias("k"), F.col(url).alias("target_uri"), payload.alias("payload"),
                           F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = (records.where(F.col("payload_bytes") >= SHORTEST_REVISIT).groupBy("payload_digest")
             .agg(F.min("k").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    again = F.col("first").isNotNull() & ~F.col("k").eqNullSafe(F.col("first"))
    return records.join(first, "payload_digest", "left").select(
        name(F.col("k")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, name(F.col("first"))).alias("refers_to"), "payload_bytes", "payload_digest",
        F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder and read the records back."""
    spark = pages.sparkSession
    register(spark)
    path = job_dir(spark, "warc")
    page_records(pages).write.format("warc").mode("append").option("path", path).save()
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    # Digests and sizes of responses are taken from the payload that came back.
    came = F.col("payload").isNotNull()
    return spark.read.format("warc").option("path", path).load().select(
        number("record_id").alias("page_id"),
        F.when(came, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(came, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))

"""Store web pages as WARC archives with a two-level capture index, and read them back through it.

Every task writes one archive of gzip members, a member per record, so that any record can be read alone.
Captures are sorted by URL key with the host reversed, which keeps the pages of a site together, and written as
compressed blocks. Each index file has a sparse directory of its blocks' first keys. A lookup
searches the files' first keys, then one directory, both by bisection, and reads one block and one record.

Archives are written through Arrow's file systems to the path that the caller gives. File names hold
the task attempt, and only files of attempts that succeeded are ever referred to.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilane.llm.store import stored

LEAST_REVISIT_BYTES = 100  # smaller payloads are always stored in full
BLOCK_CAPTURES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CRLF = b"\r\n"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels in reverse, then the rest. Null for null; without ``://`` the URL itself."""
    host = F.lower(F.regexp_extract(url, r"^[^:]*://([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^[^:]*://[^/?#:]*", "")
    return F.when(F.instr(url, "://") > 0, F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url)


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide which of ``pages (page_id, url, html)`` are stored in full: adds payload_digest, record_type and refers_to.

    Of equal payloads of at least 100 bytes, that of the smallest ``page_id`` is the response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"))
    first = (hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("page_id") > F.col("first_id")
    return (hashed.join(first, "payload_digest", "left")
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisits, F.col("first_id"))).drop("first_id"))


def _record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(row: object, date: str) -> bytes:
    """One WARC record as a gzip member."""
    response = row.record_type == "response"
    block = HTTP_HEAD + (row.html.encode("utf-8", "replace") if response else b"")
    head = ["WARC/1.1", f"WARC-Type: {row.record_type}", f"WARC-Record-ID: {_record_id(row.page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{row.payload_digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}", f"Page-ID: {row.page_id or ''}"]
    if row.url is not None:
        head.append("WARC-Target-URI: " + row.url.replace("\r", "%0D").replace("\n", "%0A"))
    if not response:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(row.refers_to)}", f"Refers-To-Page-ID: {row.refers_to}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress(CRLF.join(x.encode("utf-8", "replace") for x in head) + 2 * CRLF + block + 2 * CRLF) + packer.flush()


def _own_name(folder: str, kind: str) -> tuple[fs.FileSystem, str, str]:
    task = TaskContext.get()
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    name = f"{kind}-{task.partitionId():05d}-{task.taskAttemptId()}"
    return files, f"{path}/{name}", name


def write_archives(planned: DataFrame, folder: str, date: str = "2013-01-01T00:00:00Z") -> DataFrame:
    """Write the records of :func:`plan_records`; returns their captures: ``key``, ``archive``, ``offset``, ``length``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path, name = _own_name(folder, "pages")
        with files.open_output_stream(f"{path}.warc.gz", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.itertuples(index=False):
                    record, at = _record(row, date), out.tell()
                    out.write(record)
                    rows.append((row.key, f"{name}.warc.gz", at, len(record)))
                yield pd.DataFrame(rows, columns=["key", "archive", "offset", "length"])

    texts = planned.select(capture_key("url", "page_id").alias("key"), F.col("page_id").cast("string"), "url", "html", "payload_digest",
                           "record_type", F.col("refers_to").cast("string"))
    return stored(texts.mapInPandas(write, "key string, archive string, offset long, length long"), "captures")


def capture_key(url: str, page_id: str) -> Column:
    """Key of one capture: that of its URL, then its page, so that no two pages share one."""
    return F.concat(F.coalesce(F.regexp_replace(url_key(F.col(url)), r"[\x00-\x20]", "%20"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col(page_id).cast("string"), F.lit("")))


@dataclass(frozen=True)
class CaptureIndex:
    """Where an index lies: its folder, and the first key and name of each of its files, in order of keys."""

    folder: str
    first_keys: tuple[str, ...]
    names: tuple[str, ...]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort captures by key and write them as compressed blocks with a directory per file.

    The driver keeps one key per file, of which there are as many as shuffle partitions.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path, name = _own_name(folder, "index")
        directory: list[tuple[str, int, int]] = []
        waiting: list[list] = []

        def close() -> None:
            block, at = zlib.compress(json.dumps(waiting).encode()), out.tell()
            out.write(block)
            directory.append((waiting[0][0], at, len(block)))
            waiting.clear()

        with files.open_output_stream(f"{path}.blocks") as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    waiting.append([row.key, row.archive, int(row.offset), int(row.length)])
                    if len(waiting) == BLOCK_CAPTURES:
                        close()
            if waiting:
                close()
        with files.open_output_stream(f"{path}.directory") as out:
            out.write(json.dumps(directory).encode())
        yield pd.DataFrame([(directory[0][0], name)] if directory else [], columns=["first_key", "name"])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
    written = sorted((r.first_key, r.name) for r in ordered.mapInPandas(write, "first_key string, name string").collect())
    return CaptureIndex(folder, tuple(k for k, _ in written), tuple(n for _, n in written))


class _Lookup:
    """Searches an index, keeping the directory and the block that it read last."""

    def __init__(self, index: CaptureIndex) -> None:
        self.index, self.file, self.block_at = index, -1, -1
        self.files, self.path = open_folder(index.folder)

    def find(self, key: str) -> list | None:
        file = bisect_right(self.index.first_keys, key) - 1
        if file < 0:
            return None
        if file != self.file:
            base = f"{self.path}/{self.index.names[file]}"
            with self.files.open_input_stream(f"{base}.directory") as source:
                self.directory = json.loads(source.read())
            self.blocks, self.file, self.block_at = self.files.open_input_file(f"{base}.blocks"), file, -1
            self.keys = [d[0] for d in self.directory]
        at = bisect_right(self.keys, key) - 1
        if at != self.block_at:
            _, offset, length = self.directory[at]
            self.block, self.block_at = json.loads(zlib.decompress(self.blocks.read_at(length, offset))), at
            self.block_keys = [c[0] for c in self.block]
        place = bisect_right(self.block_keys, key) - 1
        return self.block[place] if place >= 0 and self.block_keys[place] == key else None


def find_captures(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """Look up ``keys (key)``: ``(key, archive, offset, length)`` of those that the index holds.

    Keys are sorted first, so each task reads every block that it needs once.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _Lookup(index)
        for batch in batches:
            found = [c for c in map(lookup.find, batch.key) if c]
            yield pd.DataFrame(found, columns=["key", "archive", "offset", "length"])

    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.select("key").repartitionByRange(parts, "key").sortWithinPartitions("key").mapInPandas(
        find, "key string, archive string, offset long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read records by range: ``(page_id, url, record_type, refers_to, html, payload_bytes, payload_digest)``.

    The digest is computed from the payload as read, and a record whose own digest differs is an error. Revisits have no
    payload here; see :func:`read_pages`.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for capture in batch.itertuples(index=False):
                if capture.archive != name:
                    name, archive = capture.archive, files.open_input_file(f"{path}/{capture.archive}")
                head, _, rest = zlib.decompress(archive.read_at(capture.length, capture.offset), wbits=31).partition(2 * CRLF)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload = rest[:int(fields["Content-Length"])].partition(2 * CRLF)[2]
                response, digest = fields["WARC-Type"] == "response", hashlib.sha256(payload).hexdigest()
                if response and fields["WARC-Payload-Digest"] != f"sha256:{digest}":
                    raise ValueError(f"damaged record at {capture.offset} of {name}")
                rows.append((fields["Page-ID"] or None, fields.get("WARC-Target-URI"), fields["WARC-Type"], fields.get("Refers-To-Page-ID"),
                             payload.decode() if response else None, len(payload) if response else None, digest if response else None))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "html", "payload_bytes", "payload_digest"]
                               ).astype({"payload_bytes": "Int64"})

    ordered = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    records = ordered.mapInPandas(read, "page_id string, url string, record_type string, refers_to string, html string, "
                                        "payload_bytes long, payload_digest string")
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages (page_id, url, html, ...)`` under ``folder``, index them, and read every page back through the index.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` as read. A revisit has size and digest
    of the response that it refers to.

    Null html is an empty payload. Rows that repeat a ``page_id`` each have a record; with equal URLs, a lookup finds one of
    them, for each. Pages without an id or a URL are archived and found like others, and are always responses if
    they lack an id. An empty table writes no records.
    """
    planned = plan_records(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")))
    index = build_index(write_archives(planned, folder), folder)
    wanted = pages.select(capture_key("url", "page_id").alias("key"))
    read = stored(read_records(find_captures(wanted, index), folder).drop("html", "url"), "read-records")
    stored_once = read.where("record_type = 'response'").select(
        F.col("page_id").alias("of"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d")).where("of is not null")
    revisited = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        stored_once.join(read.select(F.col("refers_to").alias("of")).distinct(), "of", "left_semi").dropDuplicates(["of"]),
        F.col("refers_to") == F.col("of"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read.where("record_type = 'response'").select(columns).union(
        revisited.select("page_id", F.col("n"), F.col("d"), "record_type", "refers_to"))

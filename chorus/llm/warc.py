"""Web archives: writing pages as WARC files, making them seekable, and reading them back.

An archive that was compressed as one whole stream can only be read from its
start.  The normaliser inflates it once, compresses every record on its own and
writes an index of their offsets beside the archive, so that any record can be
read alone afterwards.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.stage import fresh_folder, stored

#: An archive is closed once it holds this many bytes of records.
ARCHIVE_BYTES = 128 << 20
#: Bytes that are read or inflated at a time.
PIECE = 1 << 20

_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "archive string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``first`` that only names it."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + payload if first is None else answer
    name = uuid.uuid4() if page_id is None else f"page:{page_id}"
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:{name}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_SAME}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _open(folder: str) -> tuple[FileSystem, str]:
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store, path


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write (page_id, url, html, first_id) as archives of one stream each; returns their names.

    Every attempt of a task writes files of its own, and only those of the
    attempt that succeeded are returned.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        names, stream, raw, size = [], None, None, 0
        for batch in batches:
            for page_id, url, page, first in zip(*batch.columns):
                if stream is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    raw = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                    stream, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1), 0
                record = _record(page_id.as_py(), url.as_py(), (page.as_py() or "").encode("utf-8", "replace"), first.as_py(), date)
                stream.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    raw.close()
                    stream = None
        if stream is not None:
            stream.close()
            raw.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return stored(pages.select("page_id", "url", "html", "first_id").mapInArrow(write, _FILES), "archives", narrow=True)


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it has one member or many."""
    unpack = zlib.decompressobj(wbits=31)
    while data := stream.read(PIECE):
        while data:
            yield unpack.decompress(data, PIECE)
            data = unpack.unconsumed_tail
            if unpack.eof:
                data = unpack.unused_data
                unpack = zlib.decompressobj(wbits=31)
    yield unpack.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, whole record) of each record in a stream of archive content."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        looked = 0
        while (end := held.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record")
                return
        fields = _fields(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]


def normalise_archives(archives: DataFrame, folder: str, into: str) -> DataFrame:
    """Rewrite each archive of ``folder`` with one gzip member per record, and an index beside it.

    The index has a line for each record: its ``offset`` and ``length`` in the
    compressed file, its id and its type.  Returns the names of the new archives.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = FileSystem.from_uri(folder)
        target, new_path = _open(into)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                new = f"{uuid.uuid4().hex}.warc.gz"
                offset = 0
                with (source.open_input_stream(f"{path}/{name}", compression=None) as stream,
                      target.open_output_stream(f"{new_path}/{new}", compression=None) as out,
                      target.open_output_stream(f"{new_path}/{new}.index.jsonl", compression=None) as index):
                    for fields, record in records(_inflated(stream)):
                        member = gzip.compress(record, compresslevel=6, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member), "id": fields["warc-record-id"],
                                                "type": fields["warc-type"]}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([new], pa.string())], names=["archive"])

    spread = archives.repartition(2 * archives.sparkSession.sparkContext.defaultParallelism)
    return stored(spread.mapInArrow(rewrite, _FILES), "normalised_archives", narrow=True)


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


_READ = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "url string, archive string, offset long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of normalised archives, each read alone at the offset that the index gives.

    The payload of a response is checked against its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        kind = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in _READ.split(", "))])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with (store.open_input_stream(f"{path}/{name}.index.jsonl", compression=None) as lines,
                      store.open_input_file(f"{path}/{name}") as archive):
                    for line in lines.read().splitlines():
                        at = json.loads(line)
                        archive.seek(at["offset"])
                        record = gzip.decompress(archive.read(at["length"]))
                        head, _, block = record.partition(b"\r\n\r\n")
                        answer, _, rest = block.partition(b"\r\n\r\n")
                        fields, size = _fields(head), int(_fields(answer)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if at["type"] == "response" and payload_digest(rest[:size]) != digest:
                            raise ValueError(f"the payload of {at['id']} does not match its digest")
                        rows.append({
                            "page_id": _page(at["id"]), "payload_bytes": size, "payload_digest": digest, "record_type": at["type"],
                            "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
                            "archive": name, "offset": at["offset"]})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    spread = archives.repartition(2 * archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, _READ)


def first_copies(pages: DataFrame, id_col: str, html_col: str, min_bytes: int) -> DataFrame:
    """(digest, first): the smallest id of the pages with each payload that occurs more than once."""
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    long_enough = pages.where(F.length(payload) >= min_bytes)
    return long_enough.groupBy(F.sha1(payload).alias("_digest")).agg(F.min(id_col).alias("_first"), F.max(id_col).alias("_last")).where(
        "_first < _last").drop("_last")


def archived_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, folder: str | None = None,
) -> DataFrame:
    """Archive every page under ``folder`` and return what the archives say about each.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is a response with its payload and the others are
    revisits of it.  Returns the id, ``payload_bytes`` and ``payload_digest`` of
    the full payload, ``record_type``, ``refers_to``, the address, the archive's
    name and the record's offset.  A null page has an empty payload.  A page
    without an id is a response and comes back without one.  Archives go to
    ``folder``/archives; without a folder, to a new one under the shared root.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "warc")
    firsts = stored(first_copies(pages, id_col, html_col, min_revisit_bytes), "first_copies", narrow=True)
    source = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    same = F.sha1(F.encode("html", "UTF-8")) == firsts["_digest"]
    marked = source.join(firsts, same, "left").withColumn("first_id", F.when(F.col("page_id") > F.col("_first"), F.col("_first")))
    streams = write_archives(marked, f"{folder}/streams")
    archives = normalise_archives(streams, f"{folder}/streams", f"{folder}/archives")
    found = read_archives(archives, f"{folder}/archives")
    return found.withColumnsRenamed({"page_id": id_col, "url": url_col})

"""WARC archives with an index: write pages as records, read selected records back.

Every record is a gzip member of its own, so any of them can be read without the rest of its
file. Writing returns the index: file, offset, length, URL and digest per record. Reading takes
rows of the index, sorts them by place and joins neighbouring byte ranges into one read.

A task writes one file under a name of its own and returns the index rows of that file. If the
task is lost and runs again, it writes another file, and the index names only the one whose
rows were kept.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.llm.tables import read_table, scratch_path, stored, text_of

GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
TASK_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id {id}, url string, payload_bytes long, payload_digest string, "
         "record_type string, refers_to {id}, file string, offset long, length long")


def _record(headers: list[tuple[str, object]], payload: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    block = f"WARC/1.1\r\n{lines}Content-Length: {len(payload)}\r\n\r\n".encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(block + payload + b"\r\n\r\n") + packer.flush()


def _clean(value: str | None) -> str | None:
    """A header value: line breaks would end it early."""
    return None if value is None else " ".join(value.split())


def _first_of_payload(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``(digest, first_id)`` of every payload, the empty one included."""
    return stored(pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id")), "payloads")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a record below ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one of least id
    becomes a response; the others become revisits that refer to it and carry no payload. Null
    html is the empty payload. A null id ranks last; rows that repeat the least id are all
    responses. ``folder`` is a URI or path that every executor can write to.
    """
    rows = pages.select(F.col(id_column).alias("page_id"),
                        F.col(url_column).cast("string").alias("url"),
                        text_of(html_column).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.encode("html", "UTF-8")))).withColumn(
        "size", F.octet_length("html").cast("long"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    first = _first_of_payload(rows.select("page_id", "digest", "size"), min_revisit_bytes)
    # Only pages that repeat another's payload need a join; they are told by id and digest.
    again = stored(rows.select("page_id", "digest").join(first, "digest")
                   .filter(~F.col("page_id").eqNullSafe(F.col("first_id")))
                   .select(F.col("page_id").alias("of"), F.col("digest").alias("payload"),
                           "first_id").distinct(), "revisits")
    typed = rows.join(again, F.col("page_id").eqNullSafe(F.col("of"))
                      & (F.col("digest") == F.col("payload")), "left").select(
        "page_id", "url", "html", "size", "digest", "first_id",
        F.col("payload").isNotNull().alias("revisit"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [part.split()[0] for part in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(folder)
        name, out, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        id_kind = None
        for batch in batches:
            id_kind = batch.schema.field("page_id").type
            found = []
            for page_id, url, html, size, digest, first_id, revisit in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if out is None:
                    filesystem.create_dir(root, recursive=True)
                    out = filesystem.open_output_stream(name, compression=None)
                digest = base64.b32encode(digest).decode()
                kind = "revisit" if revisit else "response"
                record = _record([
                    ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                    ("WARC-Date", now), ("WARC-Target-URI", _clean(url)),
                    ("WARC-Payload-Digest", f"sha1:{digest}"),
                    ("WARC-Profile", REVISIT_PROFILE if revisit else None),
                    ("X-Page-ID", page_id), ("X-Payload-Length", size),
                    ("X-Refers-To-Page-ID", first_id if revisit else None),
                ], b"" if revisit else html.encode())
                out.write(record)
                found.append((page_id, url, size, digest, kind, first_id, name, offset,
                              len(record)))
                offset += len(record)
            if found:
                columns = [pa.array(values, id_kind if i in (0, 5) else None)
                           for i, values in enumerate(zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, names)
        if out is not None:
            out.close()

    return stored(typed.mapInArrow(write, INDEX.format(id=id_type)), "warc-index")


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a URI or a plain path."""
    if "://" not in folder and not folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


def plan_reads(index: DataFrame, gap_bytes: int = GAP_BYTES,
               read_bytes: int = READ_BYTES) -> DataFrame:
    """Join the records' byte ranges into reads: ``(file, start, end, records)``.

    Records of one file less than ``gap_bytes`` apart share a read, as long as they begin in
    the same stretch of ``read_bytes`` of the file.
    """
    stretch = F.floor(F.col("offset") / read_bytes)
    order = W.partitionBy("file", "stretch").orderBy("offset")
    apart = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(order) > gap_bytes
    return (index.select("file", "offset", "length", stretch.alias("stretch"))
            .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("read", F.sum("apart").over(order))
            .groupBy("file", "stretch", "read")
            .agg(F.min("offset").alias("start"),
                 F.max(F.col("offset") + F.col("length")).alias("end"),
                 F.array_sort(F.collect_list("offset")).alias("records"))
            .select("file", "start", "end", "records"))


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one gzipped record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def read_archives(index: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """The records that ``index`` names, read back from their files.

    One row per record: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``html`` (null for revisits). Digests of responses are
    computed from the payload read; a difference from the header is an error.
    """
    # The index is small but what it names is not: spread the reads by their bytes.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    reads = plan_reads(index).repartition(tasks)
    schema = (f"page_id {id_type}, url string, payload_bytes long, payload_digest string, "
              f"record_type string, refers_to {id_type}, html string")
    names = [part.split()[0] for part in schema.split(", ")]

    def page(headers: dict[str, str], payload: bytes) -> tuple:
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        whole = headers["WARC-Type"] == "response"
        if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        return (headers.get("X-Page-ID"), headers.get("WARC-Target-URI"),
                len(payload) if whole else int(headers["X-Payload-Length"]), digest,
                headers["WARC-Type"], headers.get("X-Refers-To-Page-ID"),
                payload.decode() if whole else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _open(folder)
        for batch in batches:
            for file, start, end, records in zip(*(c.to_pylist() for c in batch.columns)):
                with filesystem.open_input_file(file) as source:
                    data = source.read_at(end - start, start)
                bounds = [offset - start for offset in records] + [end - start]
                found = []
                for a, b in zip(bounds, bounds[1:]):
                    found.append(page(*parse_record(data[a:b])))
                columns = [pa.array(values, pa.string()) if i not in (2,) else pa.array(values)
                           for i, values in enumerate(zip(*found))]
                columns[0], columns[5] = (pa.array(
                    columns[i].to_pylist(), pa.string()).cast(kind) for i in (0, 5))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = pa.int64() if id_type in ("long", "bigint") else pa.string()
    return reads.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages of a folder of tables as WARC archives and read them back."""
    folder = scratch_path(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).drop("html", "url")

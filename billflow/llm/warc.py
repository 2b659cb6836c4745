"""Writing web pages as WARC archives and reading them back.

Records are range-sorted by page id, compressed one by one, and written to files that roll over at a
compressed size. A file is written under a temporary name and renamed when complete; what it holds
depends on its range only, so a task that runs again writes the same file again. Ranges come from a sample of the ids,
so another run over a large table may cut its files elsewhere. The manifest lists the files with their records and
sizes, and is written last. Only what it lists belongs to the archive.
Pages with a payload that another page has too become revisit records without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.session import new_run_dir
from billflow.sources.tables import read_table

#: Compressed bytes after which a new file begins, and the time written to records unless given.
FILE_BYTES, DATE = 16 << 20, "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a whole HTTP response, or its header alone if the payload is in another record."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    target = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    least_shared: int = 0, date: str = DATE, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write all pages to new files in ``folder`` and return the manifest (file, records, bytes).

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the largest id gets the response
    record; the others revisit it. A null page text is empty, a null address is replaced by the record's own name.
    Page ids must be whole numbers; rows that share an id and a payload get alike records. ``folder`` must be on
    storage that all executors share. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumn("same", F.sha1("html"))
    # Who revisits whom is settled on ids and digests alone. The answers then travel with the pages to their
    # range, where they come before the pages they are about, so each text is shuffled once.
    keys = rows.where(F.octet_length("html") >= least_shared).select("page_id", "same")
    shared = keys.groupBy("same").agg(F.max("page_id").alias("newest"), F.count("*").alias("uses")).where("uses > 1")
    revisits = keys.join(shared, "same").where("page_id is null or page_id < newest").select(
        "page_id", "same", F.col("newest").alias("refers_to"), F.lit(0).alias("is_page")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    alike = Window.partitionBy("page_id", "same").orderBy("is_page", "url").rowsBetween(Window.unboundedPreceding, 0)
    ordered = (
        rows.withColumn("is_page", F.lit(1)).unionByName(revisits, allowMissingColumns=True)
        .repartitionByRange(parts, "page_id", "same")
        .withColumn("refers_to", F.max("refers_to").over(alike))
        .where("is_page = 1").select("page_id", "url", "html", "refers_to")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        part, done, held, records = TaskContext.get().partitionId(), 0, io.BytesIO(), 0

        def close() -> pd.DataFrame:
            nonlocal done, held, records
            name = f"pages-{part:06d}-{done:04d}.warc.gz"
            hidden = f"{root}/.{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(hidden, compression=None) as out:
                out.write(held.getbuffer())
            files.move(hidden, f"{root}/{name}")
            row = pd.DataFrame({"file": [name], "records": [records], "bytes": [held.tell()]})
            done, held, records = done + 1, io.BytesIO(), 0
            return row

        for frame in frames:
            refers = frame.refers_to.astype("Int64")
            for id, url, html, to in zip(frame.page_id.astype("Int64"), frame.url, frame.html, refers):
                number, other = (None if pd.isna(x) else int(x) for x in (id, to))
                held.write(gzip.compress(record(number, url, html.encode(), other, date), 6, mtime=0))
                records += 1
                if held.tell() >= file_bytes:
                    yield close()
        if records:
            yield close()

    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    ordered.mapInPandas(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive file."""
    with gzip.open(io.BytesIO(content)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record begins with {line[:40]!r}")
            fields = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, stream.read(int(fields["Content-Length"]))
            stream.read(4)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, payload_bytes, payload_digest, refers_to, html) of all records in ``folder``.

    Revisits have no html. A response whose payload doesn't fit its digest fails the read, and so does a missing file
    or manifest. Other files in the folder are not read.
    """
    names = [row["file"] for row in spark.read.parquet(f"{folder}/manifest").select("file").collect()]
    if not names:
        return spark.createDataFrame([], _READ)
    found = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names]).select("content")

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = re.compile(r"<urn:page:(-?\d+)>")
        for frame in frames:
            for content in frame.content:
                rows = []
                for fields, block in records(content):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    whole, sha1 = fields["WARC-Type"] == "response", fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if whole and digest(payload) != sha1:
                        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
                    ids = [number.fullmatch(fields.get(x, "")) for x in ("WARC-Record-ID", "WARC-Refers-To")]
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    one, other = (int(m[1]) if m else None for m in ids)
                    rows.append((one, fields["WARC-Target-URI"], fields["WARC-Type"], size, sha1, other, payload.decode() if whole else None))
                    if len(rows) == 1000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    return found.mapInPandas(parse, _READ)


_READ = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[x.split()[0] for x in _READ.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new archive and list what it holds."""
    folder = new_run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives: write pages as sharded WARC files and read them back.

Pages are dealt out by ranges of their id, cut where the data says, so the same pages always give
the same files. Each task writes its range in order and begins a new file when the compressed size
reaches a limit. Files get temporary names first; they take their own names and enter the manifest
only after all tasks are done, so a lost executor leaves nothing half-written in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import cut_lineage, run_store
from assetlens.sources.tables import read_table

#: A file is closed once its compressed records reach this size.
FILE_BYTES = 256 << 20
#: Payload bytes of one task: a part of the whole, within these limits.
LEAST_RANGE_BYTES, MOST_RANGE_BYTES, RANGES = 1 << 20, 1 << 30, 64
#: The pages have no fetch time; a fixed date keeps the archives reproducible.
RECORD_DATE = "2026-01-01T00:00:00Z"
RECORD_IDS = uuid.UUID("8b2a66f0-36c5-4a1e-9a35-0f1f3f6f2d11")
MANIFEST = "manifest.json"

RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORD_IDS, f'{page_id}/{digest}/{copy}')}>"


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, copy: int = 0) -> bytes:
    """One record. A revisit has the HTTP headers of its response, but not the payload."""
    digest = base32_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    if not revisit:
        block += payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id, digest, copy)),
        ("WARC-Date", RECORD_DATE),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base32_digest(block)}"),
        ("Page-ID", page_id),
    ]
    if revisit:
        headers += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", record_id(refers_to, digest)),
            ("Refers-To-Page-ID", refers_to),
        ]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_headers(lines: io.BufferedIOBase) -> dict[str, str]:
    headers = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def read_records(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an open archive, one in memory at a time; raises if a digest doesn't fit."""
    archive = io.BufferedReader(gzip.GzipFile(fileobj=file))
    while (version := archive.readline()):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = read_headers(archive)
        block = archive.read(int(headers["content-length"]))
        archive.read(4)
        if headers["warc-block-digest"] != f"sha1:{base32_digest(block)}":
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        content = io.BytesIO(block)
        content.readline()
        size = int(read_headers(content)["content-length"])
        kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
        payload = content.read() if kind == "response" else None
        if payload is not None and (len(payload) != size or base32_digest(payload) != digest):
            raise ValueError(f"damaged payload {headers['warc-record-id']}")
        page_id, refers_to = (int(headers[h]) if h in headers else None for h in ("page-id", "refers-to-page-id"))
        yield page_id, headers.get("warc-target-uri"), kind, size, digest, refers_to, payload


def range_starts(pages: DataFrame, range_bytes: int | None = None) -> list[int]:
    """First ids of consecutive ranges with about equal bytes, from columns page_id and bytes.

    Bytes are counted by the leading bits of the ids: 4096 counts at first, then as many again
    inside each one that is too large. The same rows always give the same ranges.
    """
    low, high, total = pages.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    if low is None:
        return []
    most = range_bytes or min(MOST_RANGE_BYTES, max(LEAST_RANGE_BYTES, total // RANGES))
    shift, large, cells = max(0, (high - low).bit_length() - 12), None, []
    while large is None or large:
        counts = pages.groupBy(F.shiftright("page_id", shift).alias("cell")).agg(F.sum("bytes").alias("bytes")).collect()
        large = [c.cell for c in counts if c.cell is not None and c.bytes > most] if shift else []
        cells += [(c.cell << shift, c.bytes) for c in counts if c.cell is not None and c.cell not in set(large)]
        if large:
            pages = pages.where(F.shiftright("page_id", shift).isin(large))
            shift = max(0, shift - 12)
    starts, held = [], 0
    for start, size in sorted(cells):
        if not starts or held + size > most:
            starts.append(start)
            held = 0
        held += size
    return starts


class ArchiveWriter:
    """Numbered files of one range, each closed when it reaches the size limit."""

    def __init__(self, staging: str, part: int, file_bytes: int):
        self.store, self.staging = fs.FileSystem.from_uri(staging)
        self.part, self.file_bytes = part, file_bytes
        self.out, self.rolls, self.done = None, 0, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.part:06d}-{self.rolls:04d}.warc.gz"
            self.temporary = posixpath.join(self.staging, f"{self.name}.{uuid.uuid4().hex}")
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.rolls, self.bytes, self.records = self.rolls + 1, 0, 0
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.bytes += len(packed)
        self.records += 1
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None
            self.done.append((self.name, self.temporary, self.records, self.bytes))


def write_range(batches: Iterator[pd.DataFrame], staging: str, file_bytes: int) -> Iterator[pd.DataFrame]:
    """Write sorted rows, whose ids are text. A row without a page says which response the next page repeats."""
    writer, refers, last, copies = None, {}, None, 0
    files = []
    for batch in batches:
        for part, page_id, digest, url, html, is_page, refers_to in batch.itertuples(index=False, name=None):
            if writer is None or writer.part != part:
                if writer:
                    writer.close()
                    files += writer.done
                writer = ArchiveWriter(staging, part, file_bytes)
            page_id = None if pd.isna(page_id) else int(page_id)
            if not is_page:
                refers = {(page_id, digest): int(refers_to)}
                continue
            copies = copies + 1 if (page_id, digest) == last else 0
            last = (page_id, digest)
            first = refers.get(last, page_id if copies else None)
            writer.write(warc_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), first, copies))
    if writer:
        writer.close()
        files += writer.done
    yield pd.DataFrame(files, columns=["name", "temporary", "records", "bytes"])


def write_archives(pages: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES, range_bytes: int | None = None) -> list[dict]:
    """Write page_id, url and html of ``pages`` as WARC files into a new folder; returns its manifest.

    Of pages with equal payloads the one with the smallest id is a response, and the others are
    revisits that refer to it. Null html is an empty payload. A page that repeats both id and
    payload is a revisit of its first copy. Pages without an id are all responses, except that
    repeats stay as they are. ``folder`` is a path or URI that every executor can write.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    sizes = cut_lineage(pages.select("page_id", "digest", F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("bytes")))
    starts = np.array(range_starts(sizes, range_bytes), np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        at = np.searchsorted(starts, ids.fill_null(0).to_numpy(), "right") - 1
        return pa.array(np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.maximum(0, at), 0), pa.int32())

    firsts = cut_lineage(sizes.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1"))
    repeats = sizes.join(firsts.select("digest", "first"), "digest").where("page_id > first").distinct()
    nothing = F.lit(None).cast("string")
    rows = pages.select("page_id", "digest", "url", "html", F.lit(True).alias("is_page"), F.lit(None).cast("long").alias("refers_to")).union(
        repeats.select("page_id", "digest", nothing, nothing, F.lit(False), "first")
    )
    dealt = rows.select(range_of("page_id").alias("part"), "*").repartitionById(max(1, len(starts)), F.col("part"))
    staging = posixpath.join(folder, f"staging-{uuid.uuid4().hex}")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(posixpath.join(root, posixpath.basename(staging)))
    files = (
        dealt.sortWithinPartitions("part", "page_id", "digest", "is_page")
        # In pandas, whole numbers beside nulls would lose digits.
        .withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
        .mapInPandas(lambda b: write_range(b, staging, file_bytes), "name string, temporary string, records long, bytes long")
        .collect()
    )
    manifest = sorted(({"name": f.name, "records": f.records, "bytes": f.bytes} for f in files), key=lambda f: f["name"])
    for file in files:
        store.move(file.temporary, posixpath.join(root, file.name))
    listed = posixpath.join(root, posixpath.basename(staging), MANIFEST)
    with store.open_output_stream(listed) as out:
        out.write("".join(json.dumps(f) + "\n" for f in manifest).encode())
    store.move(listed, posixpath.join(root, MANIFEST))
    # What failed attempts left in this run's own staging folder.
    store.delete_dir(posixpath.join(root, posixpath.basename(staging)))
    return manifest


def record_rows(rows: list[tuple]) -> pd.DataFrame:
    """Rows of ``RECORDS``; ids that may be null keep all their digits."""
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    values = zip(columns, zip(*rows) if rows else [()] * len(columns))
    return pd.DataFrame({c: pd.array(v, "Int64") if c in ("page_id", "refers_to") else pd.Series(v, dtype=object) for c, v in values})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in the manifest of ``folder``, with digests checked."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(posixpath.join(root, MANIFEST)) as lines:
        names = [json.loads(line)["name"] for line in lines.read().splitlines()]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"]):
            rows, held = [], 0
            with store.open_input_stream(posixpath.join(root, name), compression=None) as file:
                for record in read_records(file):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held > 8 << 20 or len(rows) >= 5_000:
                        yield record_rows(rows)
                        rows, held = [], 0
            yield record_rows(rows)

    files = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "file int, name string")
    return files.repartitionById(max(1, len(names)), F.col("file")).select("name").mapInPandas(read, RECORDS)


def query_warc_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report what the archives say about each."""
    archive = posixpath.join(run_store(spark, "warc"), "archive")
    if "://" not in archive and not archive.startswith("file:"):
        archive = f"file://{archive}"
    write_archives(read_table(spark, folder, "pages", ["page_id", "url", "html"]), archive)
    return read_archives(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

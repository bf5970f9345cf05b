"""Web archives: pages written as WARC files that come out the same on every run.

Pages are ordered by id and cut into shards of about equal size by running totals, not by
sampling. A task writes the records of a shard one after another, each compressed on its own, and begins a
new file once one has reached its size. Headers and digests are made anew from the payload. Files get temporary
names first; the manifest that Spark commits names one finished attempt of each shard, and only
those files are then renamed. A lost task or a stopped run leaves no half-written archive under a final name.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import stage

#: Payload bytes of a shard, and compressed bytes after which a file is full.
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
NO_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "shard int, file string, temporary string, records bigint, bytes bigint"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a path or a URI, and the path in it."""
    folder = folder.removeprefix("file:") if folder.startswith("file:/") and not folder.startswith("file://") else folder
    return fs.FileSystem.from_uri(folder)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(kind: str, page: int | None, url: str | None, payload: bytes, digest: str, date: str, original: tuple | None) -> bytes:
    """One record, compressed. A revisit has the response's HTTP header but not its payload."""
    clean = lambda s: " ".join((s or "").split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": clean(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
    }
    if original:
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:page:{original[0]}>",
            "WARC-Refers-To-Target-URI": clean(original[1]),
        }
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 0, date: str = NO_DATE
) -> DataFrame:
    """Write a record for every row of ``pages`` into ``folder``, a new folder on storage that all executors share.

    The payload is the text in UTF-8, empty for null. Of equal payloads of at least ``least_revisit``
    bytes, the page with the largest id is a response and the others are revisits that refer to it. Rows that
    repeat that id and payload are responses too; a null id counts as smaller than any other.
    Returns the manifest, which is also kept as Parquet in ``folder``: shard, file, records and bytes. An empty table
    gives an empty manifest.
    """
    spark = pages.sparkSession
    page = F.col(id_col).cast("bigint").alias("page")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(page, F.col(url_col).alias("url"), payload.alias("payload"))
    keys = rows.select("page", "url", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha"))
    keys = stage(keys.repartitionByRange("page").withColumn("range", F.spark_partition_id()), "payloads")

    last = keys.where(F.col("bytes") >= least_revisit).groupBy("sha").agg(F.max(F.struct("page", "url")).alias("last"), F.count("*").alias("n"))
    revisits = keys.join(last.where("n > 1"), "sha").where("page is null or page < last.page").where("last.page is not null")
    revisits = revisits.select("page", F.col("last.page").alias("original"), F.col("last.url").alias("original_url"), F.col("sha").alias("revisit_sha"))

    # running totals: those of earlier ranges, then those within a range
    ranges = keys.groupBy("range").agg(F.sum("bytes").alias("size"))
    before = ranges.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    order = Window.partitionBy("range").orderBy("page", "sha", "url").rowsBetween(Window.unboundedPreceding, 0)
    placed = keys.join(F.broadcast(before), "range").select("page", F.floor((F.col("before") + F.sum("bytes").over(order)) / SHARD_BYTES).alias("shard"))
    starts = placed.where("page is not null").groupBy("shard").agg(F.min("page").alias("first")).orderBy("shard")
    starts = np.array([r["first"] for r in starts.collect()], np.int64)[1:]  # eight bytes for each shard

    @F.pandas_udf("int")
    def shard_of(page: pd.Series) -> pd.Series:
        known = page.notna()
        return pd.Series(np.where(known, np.searchsorted(starts, page.fillna(0).astype("int64"), "right"), 0))

    nothing = lambda kind: F.lit(None).cast(kind)
    told = revisits.distinct().select("page", nothing("string").alias("url"), nothing("binary").alias("payload"), "original", "original_url", "revisit_sha")
    whole = rows.select("*", nothing("bigint").alias("original"), nothing("string").alias("original_url"), nothing("string").alias("revisit_sha"))
    both = told.unionByName(whole).withColumn("shard", shard_of("page"))
    both = both.repartition(len(starts) + 1, "shard").sortWithinPartitions("shard", "page", F.col("revisit_sha").desc_nulls_last(), "payload", "url")
    columns = ["shard", "page", "url", "payload", "original", "original_url", "revisit_sha"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        system.create_dir(f"{path}/temporary", recursive=True)
        attempt, out, done, now, number = uuid.uuid4().hex, None, [], None, 0
        originals: dict = {}  # of the payloads of one page id

        def close() -> None:
            out.close()
            done.append((now, f"part-{now:06d}-{number:04d}.warc.gz", temporary, records, size))

        for batch in batches:
            for shard, page, url, payload, original, original_url, sha in zip(*(c.to_pylist() for c in batch.columns)):
                if sha is not None:
                    if originals.get("page", "") != page:
                        originals = {"page": page}
                    originals[sha] = (original, original_url)
                    continue
                if out and (shard != now or size >= FILE_BYTES):
                    close()
                    number, out = (number + 1 if shard == now else 0), None
                if not out:
                    now, size, records = shard, 0, 0
                    temporary = f"temporary/{shard:06d}-{number:04d}-{attempt}"
                    out = system.open_output_stream(f"{path}/{temporary}", compression=None)
                sha1 = hashlib.sha1(payload)
                seen = originals.get(sha1.hexdigest()) if originals.get("page", "") == page else None
                record = _record("revisit" if seen else "response", page, url, payload, _base32(sha1.digest()), date, seen)
                out.write(record)
                size, records = size + len(record), records + 1
        if out:
            close()
        yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=["shard", "file", "temporary", "records", "bytes"]).astype({"shard": "int32"}), preserve_index=False)

    written = stage(both.select(columns).mapInArrow(write, MANIFEST), "written")

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        for pdf in frames:
            for temporary, final in zip(pdf.temporary, pdf.file):
                # a second attempt finds what the first has renamed already
                if system.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{path}/{temporary}", f"{path}/{final}")
            yield pdf

    written.mapInPandas(publish, MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(system: fs.FileSystem, path: str) -> Iterator[tuple[dict, bytes]]:
    """Header and block of each record of a compressed archive; holds one record at a time."""
    with system.open_input_stream(path, compression=None) as stream:
        rest = b""
        while rest or (rest := stream.read(1 << 20)):
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                parts.append(unpacker.decompress(rest))
                rest = unpacker.unused_data if unpacker.eof else stream.read(1 << 20)
                if not unpacker.eof and not rest:
                    raise ValueError(f"{path} ends within a record")
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), block[:-4]


def read_warc(manifest: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of the archives that a manifest names, one row for each.

    Columns: page_id, url, payload_bytes, payload_digest (bare base32 SHA-1), record_type, refers_to, and the
    payload if wanted (null for revisits). Responses are measured anew; a payload that doesn't fit its
    digest is an error. For revisits size and digest are those that the record states.
    """
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    number = lambda urn: int(n) if urn and (n := urn.strip("<>").rpartition(":")[2]) else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.split(", ")]
        as_frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
        system, path = _open(folder)
        for pdf in frames:
            for file in pdf.file:
                rows, held = [], 0
                for head, block in _records(system, f"{path}/{file}"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = head["WARC-Type"] == "response"
                    if response and (len(payload), _base32(hashlib.sha1(payload).digest())) != (size, digest):
                        raise ValueError(f"{file}: the payload of {head['WARC-Record-ID']} doesn't fit its digest")
                    rows.append((number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), size, digest, head["WARC-Type"],
                                 number(head.get("WARC-Refers-To")), payload if response and with_payload else None))
                    held += len(payload) if with_payload else 100
                    if held > 8 << 20:
                        yield as_frame(rows)
                        rows, held = [], 0
                yield as_frame(rows)

    files = manifest.select("file")
    found = files.repartition(min(max(1, files.count()), 10_000)).mapInPandas(read, schema)
    return found if with_payload else found.drop("payload")

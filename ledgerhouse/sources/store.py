"""Parquet table storage for the warehouse layers, with completion records.

A warehouse is a folder ``root``. Each full write of a table goes to a new
version folder ``root/<layer>/<name>/v-<id>``; the record
``root/_state/<layer>.<name>.json`` then names that folder together with the
row count and a fingerprint of the input files. A version becomes visible only
when the record points at it, after it is completely written, so readers
never see a half-written table, a refresh stopped in the middle of a write
resumes by rebuilding exactly the tables whose record is missing or stale, and
two jobs building the same table at once each write their own folder.
Tables written by partition keep a list of folders for each partition in their
record. An incremental load writes new folders, which replace the partitions it
names or add to the others, and the new record makes all of them visible at once.

File-system calls go through the Hadoop FileSystem of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The partition of rows without a value in the partitioning column.
NO_VALUE = "none"
# Takes about a third less room than Parquet's usual codec for tables of ids and times.
COMPRESSION = "zstd"


def among(col: str, values: Sequence) -> Column:
    """Whether a column holds one of `values`, which may include None."""
    found = F.coalesce(F.col(col).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(col).isNull() if None in values else found


class TableStore:
    """Read, write and track the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._replaced: dict[str, float] = {}

    # -- file-system helpers -------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file under another name first, so readers find the old text or the new one."""
        fs, p = self._path(path)
        fs, new = self._path(f"{path}.{uuid.uuid4().hex}")
        out = fs.create(new, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        new, p = fs.makeQualified(new), fs.makeQualified(p)
        hadoop.FileContext.getFileContext(p.toUri(), self.spark._jsc.hadoopConfiguration()).rename(new, p, overwrite)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def file_signature(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of a file or of every file under a folder."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

    # -- tables --------------------------------------------------------------
    def location(self, layer: str, name: str) -> str:
        """The folder of the table's current version (a not-yet-used folder when there is none)."""
        st = self.state(layer, name)
        if st and st.get("path"):
            return st["path"]
        return f"{self.root}/{layer}/{name}/v-none"

    def _new_version(self, layer: str, name: str) -> str:
        path = f"{self.root}/{layer}/{name}/v-{uuid.uuid4().hex[:16]}"
        self._made.add(path)
        return path

    def _state_path(self, layer: str, name: str) -> str:
        return f"{self.root}/_state/{layer}.{name}.json"

    def state(self, layer: str, name: str) -> dict | None:
        text = self.read_text(self._state_path(layer, name))
        return json.loads(text) if text else None

    def is_complete(self, layer: str, name: str, inputs: str | None = None) -> bool:
        """True when the record names a finished version (built from `inputs`, when given)."""
        st = self.state(layer, name)
        if not st or st.get("state") != "complete" or not st.get("path"):
            return False
        return inputs is None or st.get("inputs") == inputs

    def read(self, layer: str, name: str, parts: Sequence | None = None) -> DataFrame:
        """The stored table; of a table written by partition, only the partitions `parts` if given."""
        current = self.state(layer, name)
        if not current or "parts" not in current:
            return self.spark.read.parquet(self.location(layer, name))
        wanted = current["parts"] if parts is None else {_part(v) for v in parts}
        folders = [folder for p in wanted for folder, _ in current["parts"].get(p, [])]
        schema = T.StructType.fromJson(current["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        inputs: str | None = None,
        partition_by: str | None = None,
        replace: Sequence | None = None,
        notes: dict | None = None,
        small: bool = False,
        sort_by: Sequence[Column] = (),
        finish: Callable[[DataFrame, Column], DataFrame] | None = None,
    ) -> DataFrame:
        """Write a table and return it as stored.

        A write goes to a new folder, published by the completion record only
        after it succeeded. With ``partition_by``, ``replace`` names the values of
        that column whose stored rows `df` replaces; rows of other values are
        added to what is stored. Without ``replace``, `df` is the whole table. ``finish`` makes
        the stored columns of rows that are already dealt out to their partitions, and keeps the column it is given.
        ``notes`` are kept in the table's record.
        ``small`` tables (marts, bounded by days, countries or
        statuses) are gathered into one file by a final shuffle, which keeps
        the work before it parallel; ``sort_by`` stores rows in that order
        and is re-applied to the returned frame.
        """
        path = self._new_version(layer, name)
        if partition_by:
            self._write_parts(df, layer, name, path, partition_by, replace, {"inputs": inputs} | (notes or {}), finish)
            return self.read(layer, name)
        out = df
        if small:
            out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by) if small else out.orderBy(*sort_by)
        out.write.parquet(path, compression=COMPRESSION)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._publish(layer, name, {"inputs": inputs, "rows": stored.count(), "path": path} | (notes or {}))
        return stored.orderBy(*sort_by) if sort_by else stored

    def _write_parts(self, df: DataFrame, layer: str, name: str, path: str, column: str, replace: Sequence | None, notes: dict, finish: Callable | None) -> None:
        parts: dict[str, list] = {}
        if replace is not None and self.is_complete(layer, name):
            parts = self.state(layer, name).get("parts")
            if parts is None:  # stored whole so far: its other rows become partitions too
                df, parts = df.unionByName(self.read(layer, name).select(df.columns).where(~among(column, replace))), {}
            parts = {p: folders for p, folders in parts.items() if p not in {_part(v) for v in replace}}
        rows = df.withColumn("_part", F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE)))
        # few files for each partition, and several tasks for a large one
        rows = rows.hint("rebalance", "_part")
        rows = finish(rows, F.col("_part")) if finish else rows
        rows.write.partitionBy("_part").parquet(path, compression=COMPRESSION)
        for r in self.spark.read.schema("_part string").parquet(path).groupBy("_part").agg(F.count("*").alias("n")).collect():
            parts.setdefault(r["_part"], []).append([f"{path}/_part={r['_part']}", r.n])
        total = sum(n for folders in parts.values() for _, n in folders)
        self._publish(layer, name, notes | {"rows": total, "path": path, "schema": rows.drop("_part").schema.jsonValue(), "parts": parts})

    def add(self, df: DataFrame, layer: str, name: str, part: str) -> None:
        """Add rows to a stored table as a partition of that name; nothing happens if it has one already.

        Stored files stay as they are, and so does the input that the record names.
        """
        current = self.state(layer, name)
        parts = current.get("parts") or {NO_VALUE: [[current["path"], current["rows"]]]}
        if part in parts:
            return
        path = self._new_version(layer, name)
        df.write.parquet(path, compression=COMPRESSION)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        added = {"rows": current["rows"] + rows, "path": path, "schema": df.schema.jsonValue(), "parts": parts | {part: [[path, rows]]}}
        self._publish(layer, name, current | added)

    def data_files(self, layer: str, name: str) -> list[int]:
        """The sizes of the data files that a reader of the table uses now."""
        return [size for folder in _folders(self.state(layer, name)) for size in self._sizes(folder)]

    def _sizes(self, folder: str) -> list[int]:
        return [size for path, size, _ in self.file_signature(folder) if path.endswith(".parquet")]

    def compact(self, layer: str, name: str, target_bytes: int = 128 << 20) -> None:
        """Merge the small files of a table written by partition into files of about `target_bytes`.

        Only partitions that have more than one file, and more than two for each `target_bytes`, are written again, all in one job. The
        new files become visible at once; readers that began earlier go on with the old ones. A compaction that stops, or during which
        another job loads the table, changes nothing.
        """
        current = self.state(layer, name)
        files = {}
        for part, folders in current.get("parts", {}).items():
            sizes = [size for folder, _ in folders for size in self._sizes(folder)]
            if len(sizes) > 1 + 2 * sum(sizes) / target_bytes:
                files[part] = max(1, sum(sizes) // target_bytes)
        if not files:
            return
        path, schema = self._new_version(layer, name), T.StructType.fromJson(current["schema"])
        merged, first = None, 0
        for part, count in files.items():
            rows = self.spark.read.schema(schema).parquet(*[folder for folder, _ in current["parts"][part]])
            rows = rows.select("*", F.lit(part).alias("_part"), (first + F.floor(F.rand(1) * count)).cast("int").alias("_file"))
            first += count
            merged = rows if merged is None else merged.unionByName(rows)
        # a task for each file: dealt by hash, several files would meet in one task
        merged.repartitionById(first, "_file").drop("_file").write.partitionBy("_part").parquet(path, compression=COMPRESSION)
        parts = current["parts"] | {part: [[f"{path}/_part={part}", sum(n for _, n in current["parts"][part])]] for part in files}
        if self.state(layer, name) == current:
            self._publish(layer, name, current | {"path": path, "parts": parts})

    def remove_replaced(self, older_than_seconds: float) -> int:
        """Remove folders that this object wrote and that were replaced so long ago; returns how many.

        Choose a time in which every reader that began before has finished. Folders of earlier runs are left to the storage's own rules.
        """
        due = [folder for folder, since in self._replaced.items() if time.monotonic() - since >= older_than_seconds]
        for folder in due:
            fs, p = self._path(folder)
            fs.delete(p, True)
            del self._replaced[folder]
        return len(due)

    def _publish(self, layer: str, name: str, record: dict) -> None:
        own = [f for f in _folders(self.state(layer, name)) if f in self._made or f.rpartition("/")[0] in self._made]
        self._replaced |= {folder: time.monotonic() for folder in own if folder not in _folders(record)}
        self.write_text(self._state_path(layer, name), json.dumps({"state": "complete"} | record))

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage.

        Used where a result is read by several jobs and must not be
        recomputed differently between them (for example a sampled range
        partitioning). Each call takes a new folder, so concurrent jobs
        never share staging data.
        """
        path = f"{self.root}/_staging/{purpose}-{uuid.uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)


def _folders(record: dict | None) -> list[str]:
    """The folders that a table's record names."""
    if not record or not record.get("path"):
        return []
    return [folder for folders in record["parts"].values() for folder, _ in folders] if "parts" in record else [record["path"]]


def _part(value) -> str:
    return NO_VALUE if value is None else str(value)

"""Published tables of which each update rewrites only the buckets that it touches.

Rows are dealt to buckets by a hash of their key.  An update writes new files
for the buckets of its keys and then a manifest that names the current files
of every bucket.  Readers take the newest complete manifest, so they see
either all of an update or nothing, and a retried update only adds one more
version with the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.streaming.common import is_published, latest_version, publish_version, remove_folder, remove_version

MANIFEST = "bucket int, buckets int, folder string"


def schema_text(df: DataFrame) -> str:
    """Column names and types of ``df``, as ``BucketedTable`` takes them."""
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


class BucketedTable:
    """A table under ``path`` in buckets of ``key``.

    ``buckets`` counts for a new table; an existing one keeps its number.  Choose
    it so that a bucket has a few files' worth of rows.  Files that this object
    wrote are removed once the newest ``keep_versions`` versions do without
    them; those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "msno", buckets: int = 32, keep_versions: int = 3):
        self.spark, self.path, self.schema, self.key, self.keep_versions = spark, path.rstrip("/"), schema, key, keep_versions
        stored = self._manifest()
        self.buckets = next((of for of, _ in stored.values()), buckets)
        self._own: set[str | int] = set()  # folders and versions written here
        self._recent: list[tuple[int, list[str]]] = []  # versions written here, each with the own folders that it replaced

    def _manifest(self) -> dict[int, tuple[int, str]]:
        """Number of buckets and current folder of each bucket that has rows."""
        if not is_published(self.spark, f"{self.path}/manifests"):
            return {}
        rows = latest_version(self.spark, f"{self.path}/manifests").collect()  # one row per bucket
        return {r.bucket: (r.buckets, r.folder) for r in rows}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, str]:
        """Current folder of each bucket that has rows."""
        return {bucket: folder for bucket, (_, folder) in self._manifest().items()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of some buckets or of all."""
        folders = self.folders()
        wanted = [folders[b] for b in sorted(folders if buckets is None else set(buckets) & set(folders))]
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def write_files(self, rows: DataFrame) -> dict[int, str]:
        """Store ``rows`` by bucket, without publishing them yet; returns the folder of each bucket."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/bucket=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        names = [status.getPath().getName() for status in found or []]
        written = {int(name.split("=")[1]): f"{folder}/{name}" for name in names}
        self._own.update(written.values())
        return written

    def replace(self, buckets: Iterable[int], rows: DataFrame) -> None:
        """Publish ``rows`` as all that the given buckets hold; other buckets stay as they are."""
        before, written = self.folders(), self.write_files(rows)
        buckets = set(buckets)
        if not buckets.issuperset(written):
            raise ValueError("rows outside the buckets to replace")
        now = {b: f for b, f in before.items() if b not in buckets} | written
        manifest = self.spark.createDataFrame([(b, self.buckets, f) for b, f in sorted(now.items())], MANIFEST)
        version = publish_version(manifest.coalesce(1), f"{self.path}/manifests")
        self._own.add(version)
        self._recent.append((version, [f for b, f in before.items() if b in buckets and f in self._own]))
        while len(self._recent) >= self.keep_versions:
            oldest, replaced = self._recent.pop(0)
            if oldest - 1 in self._own:
                remove_version(self.spark, f"{self.path}/manifests", oldest - 1)
            for f in replaced:
                remove_folder(self.spark, f)

    def upsert(self, changed: DataFrame) -> list[int]:
        """Replace or add the rows of the keys in ``changed``, one row each; returns the buckets rewritten.

        ``changed`` is computed once.
        """
        delta = self.write_files(changed)
        if delta:
            new = self.spark.read.schema(self.schema).parquet(*delta.values())
            keys = new.select(F.col(self.key).alias("_changed"))
            old = self.read(delta).join(keys, F.col(self.key).eqNullSafe(F.col("_changed")), "left_anti")
            self.replace(delta, old.unionByName(new))
            for folder in delta.values():
                remove_folder(self.spark, folder)
        return sorted(delta)


def start_upserts(
    totals: DataFrame,
    table: BucketedTable,
    checkpoint: str,
    interval: str | None = None,
    then: Callable[[list[int]], None] | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate by key and publish the rows that each micro-batch changed.

    Without ``interval`` the query ends when it has read what is there; with
    one, such as ``1 minute``, it goes on until it is stopped.  ``then`` is called
    with the buckets of each update.  A micro-batch repeated after a failure
    writes the same totals again, so they are exact across stops.  The first
    micro-batch of a new checkpoint replaces what the table held before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            changed = list(range(table.buckets))
            table.replace(changed, batch)
        else:
            changed = table.upsert(batch)
        if then and changed:
            then(changed)

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

"""Stream sources, published tables and run helpers shared by the streaming jobs.

Stateful jobs keep their running aggregates in Spark's checkpointed state
store and publish the whole current result after every micro-batch as the next
version of a Parquet table.  A micro-batch that is retried after a failure
publishes the same result once more, and readers take the newest complete
version, so results are exactly-once across stops and restarts.  A running
query keeps only its newest versions, so storage does not grow with the number
of micro-batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlens.session import lasting_dir
from churnlens.sources.schemas import struct_of
from churnlens.sources.tables import bind_columns

VERSION = "version"


def stream_source_path(base: str, name: str) -> str:
    """Pattern of the files of source ``name`` under ``base``.

    A file stream source needs a folder or a pattern; the pattern matches the
    table whether it is stored as one file or as a folder of part files.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Source ``name`` as a stream of Parquet files, with its declared schema bound by name."""
    reader = spark.readStream.schema(struct_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_columns(reader.parquet(stream_source_path(base, name)), name)


def stream_dirs(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    """Default (checkpoint, output) folders of a streaming job over sources under ``base``.

    A later session finds them again if ``spark.checkpoint.dir`` is the same.
    """
    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    root = f"{lasting_dir(spark)}/streams/{job}/{tag}"
    return f"{root}/checkpoint", f"{root}/output"


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The versions under ``table``, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{VERSION}=*")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.globStatus(folder) or []]
    return {int(p.getName().split("=")[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in paths}


def publish_version(result: DataFrame, table: str) -> int:
    """Write a full result as the next version of ``table`` and return its number."""
    version = max(_versions(result.sparkSession, table), default=-1) + 1
    result.write.parquet(f"{table.rstrip('/')}/{VERSION}={version}")
    return version


def latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of ``table``."""
    newest = max(version for version, complete in _versions(spark, table).items() if complete)
    return spark.read.parquet(f"{table.rstrip('/')}/{VERSION}={newest}")


def is_published(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` has a complete version."""
    return any(_versions(spark, table).values())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote, through its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def remove_version(spark: SparkSession, table: str, version: int) -> None:
    """Delete one version of ``table`` that the caller published."""
    remove_folder(spark, f"{table.rstrip('/')}/{VERSION}={version}")


def start_published(
    result: DataFrame,
    table: str,
    checkpoint: str,
    refresh=None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish each result version.

    ``refresh`` optionally turns the aggregate of a micro-batch into the
    table to publish.  Once a version is written, versions this query wrote
    earlier are removed beyond the newest ``keep_versions``; versions from
    earlier runs are left alone.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(publish_version(refresh(batch) if refresh else batch, table))
        while len(written) > keep_versions:
            remove_version(batch.sparkSession, table, written.pop(0))

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything it found, then return."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err

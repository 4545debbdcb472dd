"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from churnlens.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later jobs read the files instead of repeating the work, also after an
    executor is lost.  The folder is this call's own; it goes when the
    application ends.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)

"""Import of raw CSV files into typed tables, with rows that do not fit set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.schemas import RAW_COLUMNS

#: Quoted fields may hold doubled quotes; outer spaces belong to the text.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_RAW = "_raw_row"


def checked_csv(spark: SparkSession, path: str, source: str, line_breaks: bool = True) -> DataFrame:
    """The declared columns of a CSV file in their types, with ``raw`` text and ``reason``.

    Columns are matched by header name.  ``reason`` names the columns whose
    values do not fit, or a wrong number of fields; it is NULL for good rows.
    With ``line_breaks``, quoted fields may hold some, and one task reads one file.
    """
    options = CSV_OPTIONS | {"multiLine": str(line_breaks).lower()}
    header = spark.read.options(**options).csv(path).columns
    missing = [c for c, _ in RAW_COLUMNS[source] if c not in header]
    if missing:
        raise ValueError(f"{path} lacks columns {missing} of source {source!r}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, _RAW]])
    rows = spark.read.options(**options, columnNameOfCorruptRecord=_RAW).schema(schema).csv(path)
    misfits = [
        F.when(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(t).isNull(), F.lit(f"{c} is no {t}")) for c, t in RAW_COLUMNS[source]
    ]
    reason = F.concat_ws("; ", F.when(F.col(_RAW).isNotNull(), F.lit("wrong number of fields")), *misfits)
    typed = [F.col(f"`{c}`").try_cast(t).alias(c) for c, t in RAW_COLUMNS[source]]
    text = F.coalesce(F.col(_RAW), F.to_csv(F.struct(*(F.col(f"`{c}`") for c in header)), {"escape": '"'}))
    return rows.select(*typed, text.alias("raw"), F.when(reason != "", reason).alias("reason"))


def import_csv(spark: SparkSession, files: dict[str, str], output: str, line_breaks: bool = True) -> DataFrame:
    """Load CSV files, named per source, into typed Parquet tables under ``output``.

    A row with a value that does not fit its column's type is never loaded; it
    goes to the table ``quarantine`` with its source, text and reason.  Where no
    quoted field holds a line break, set ``line_breaks`` to False: then many
    tasks read a large file.  Returns one row per source: file_name, file_rows,
    loaded_rows and rejected_rows.
    """
    counts = []
    for source, path in files.items():
        rows = checked_csv(spark, path, source, line_breaks)
        rows.filter("reason is null").drop("raw", "reason").write.parquet(f"{output}/{source}.parquet")
        rejected = rows.filter("reason is not null").select(F.lit(source).alias("source"), "raw", "reason")
        rejected.write.mode("append").parquet(f"{output}/quarantine.parquet")
        counts.append((source, path.rstrip("/").rsplit("/", 1)[-1], rows.count()))
    report = spark.createDataFrame(counts, "source string, file_name string, file_rows long")
    loaded = spark.createDataFrame(
        [(s, spark.read.parquet(f"{output}/{s}.parquet").count()) for s in files], "source string, loaded_rows long"
    )
    rejected = spark.read.parquet(f"{output}/quarantine.parquet").groupBy("source").agg(F.count("*").alias("rejected_rows"))
    return report.join(loaded, "source").join(rejected, "source", "left").fillna(0, ["rejected_rows"])

"""Readers and writers for raw sources and derived tables.

Raw sources are read with their declared schema and bound by column name.
Parquet sources are read as stored and projected by name, so the scan only
touches the declared columns; CSV sources are read as text with a header and
cast by name, which avoids the extra inference pass over the whole file and
cannot bind a column by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.schemas import FEATURE_SOURCES, RAW_COLUMNS


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named source under a base URI (any Hadoop file system)."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a source as stored: Parquet with its own schema, CSV as header-named text."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False)
    raise ValueError(f"unsupported format: {fmt}")


def read_csv(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a CSV file with a header.

    With ``name``, the declared columns of that source are bound by header
    name and converted to their declared types; without it, every column is
    read as text.  Empty and missing trailing fields are NULL.
    """
    df = read_raw(spark, path, "csv")
    return bind_columns(df, name) if name else df


def bind_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source ``name`` from ``df`` by exact name.

    A column stored with another type is converted; a value that does not fit
    the declared type fails the job with the column and the value, because a
    silent NULL would change totals.  Missing columns raise an error naming them.
    """
    present = set(df.columns)
    declared = RAW_COLUMNS[name]
    missing = [col for col, _ in declared if col not in present]
    if missing:
        raise ValueError(f"source {name!r} lacks declared columns {missing}")
    stored = dict(df.dtypes)
    cols = []
    for col, typ in declared:
        c = F.col(f"`{col}`")
        cols.append(c if stored[col] == typ else _fitting(c, typ, f"{name}.{col}").alias(col))
    return df.select(*cols)


def _fitting(value: Column, typ: str, where: str) -> Column:
    """``value`` as ``typ``; a value that does not fit is an error."""
    converted = value.try_cast(typ)
    message = F.concat(F.lit(f"{where} does not fit {typ}: "), value.cast("string"))
    return F.when(value.isNotNull() & converted.isNull(), F.raise_error(message).cast(typ)).otherwise(converted)


def read_source(
    spark: SparkSession, base: str, name: str, fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """Read one raw source with its declared schema, binding columns by name."""
    return bind_columns(read_raw(spark, path or source_path(base, name, fmt), fmt), name)


def read_sources(
    spark: SparkSession,
    base: str,
    names: list[str] | None = None,
    fmt: str = "parquet",
    paths: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read several raw sources, keyed by name.

    ``paths`` gives the locations of sources whose files are not named after
    them; the others lie under ``base``.
    """
    return {n: read_source(spark, base, n, fmt, (paths or {}).get(n)) for n in (names or FEATURE_SOURCES)}


def write_table(df: DataFrame, path: str) -> None:
    """Store a derived table as Parquet, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored derived table."""
    return spark.read.parquet(path)

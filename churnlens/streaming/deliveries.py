"""The feature table brought up to date from newly delivered files alone.

Payment and log files arrive in deliveries.  The store keeps running totals per
subscriber together with the list of files that they cover, so a file counts
once however often it is offered, and old files are never read again.  Totals
and features lie in buckets of subscribers, and a delivery rewrites only the
buckets that it touches.  One manifest names the current totals, features and
covered files; it is published last, so readers see all of a delivery or nothing
of it, and a refresh that was cut off is simply repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.features import PAYMENT_COLUMNS, TABLE_COLUMNS, USAGE_COLUMNS
from churnlens.sources.schemas import struct_of
from churnlens.sources.tables import bind_columns, read_source
from churnlens.streaming.buckets import BucketedTable
from churnlens.streaming.common import is_published, latest_version, publish_version, remove_folder
from churnlens.streaming.totals import combined_totals, features_from_totals

MANIFEST = "part string, bucket int, buckets int, location string"
_SUMS = ["_pay_rows", "_use_rows", *PAYMENT_COLUMNS, *USAGE_COLUMNS]
_kind = lambda column: "double" if column == "total_secs_played" else "bigint"
TOTALS = ", ".join(["msno string", *(f"{c} {_kind(c)}" for c in _SUMS)])
FEATURES = ", ".join(
    ["msno string", "is_churn int", *(f"{c} {_kind(c)}" for c in [*PAYMENT_COLUMNS, *USAGE_COLUMNS]), "age_cleaned int", "is_male int", "is_female int"]
)


@dataclass(frozen=True)
class Intake:
    """What a refresh took in: rows of new files, and labelled subscribers with a row in them."""

    payment_rows: int = 0
    log_rows: int = 0
    changed_subscribers: int = 0


class DeliveredFeatures:
    """A feature table under ``path``, kept current from deliveries of files.

    ``buckets`` counts for a new store; an existing one keeps its number.  Files
    are known by their path, so a delivered file must not be changed afterwards.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path = spark, path.rstrip("/")
        stored = self._manifest()
        self.buckets = stored[0].buckets if stored else buckets
        self._totals = BucketedTable(spark, f"{self.path}/totals", TOTALS, buckets=self.buckets)
        self._features = BucketedTable(spark, f"{self.path}/features", FEATURES, buckets=self.buckets)

    def _manifest(self) -> list:
        """One row per bucket of each part, and one per covered file."""
        table = f"{self.path}/manifests"
        return latest_version(self.spark, table).collect() if is_published(self.spark, table) else []

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The feature table as last published."""
        return self._read([r.location for r in self._manifest() if r.part == "features"], FEATURES).select(*TABLE_COLUMNS)

    def _new_files(self, name: str, folder: str, covered: set[str]) -> list[str]:
        offered = self.spark.read.schema(struct_of(name)).parquet(folder).inputFiles()
        return sorted({unquote(f) for f in offered} - covered)

    def _rows(self, name: str, files: list[str]) -> DataFrame:
        return bind_columns(self.spark.read.parquet(*files), name) if files else self.spark.createDataFrame([], struct_of(name))

    def take_in(self, train: DataFrame, members: DataFrame, payments: str, logs: str, rebuild: bool = False) -> Intake:
        """Bring totals and features up to date with the files under the folders ``payments`` and ``logs``.

        Files taken in before are skipped.  Labels and members are read for the
        touched buckets; after a change to them, ``rebuild`` rewrites all features
        from the kept totals.
        """
        manifest = self._manifest()
        covered = {r.location for r in manifest if r.part == "file"}
        new = {name: self._new_files(name, folder, covered) for name, folder in [("payment_transactions", payments), ("user_logs", logs)]}
        everything = rebuild or not manifest
        if not everything and not any(new.values()):
            return Intake()
        current = {part: {r.bucket: r.location for r in manifest if r.part == part} for part in ("totals", "features")}

        delta = self._totals.write_files(combined_totals(*(self._rows(name, files) for name, files in new.items())))
        added = self._read(list(delta.values()), TOTALS)
        before = self._read([f for b, f in current["totals"].items() if b in delta], TOTALS)
        merged = before.unionByName(added).groupBy("msno").agg(*(F.sum(c).alias(c) for c in _SUMS))
        totals = current["totals"] | (self._totals.write_files(merged) if delta else {})

        touched = sorted(range(self.buckets) if everything else delta)
        here = self._features.bucket().isin(touched)
        known = self._read([totals[b] for b in touched if b in totals], TOTALS)
        rewritten = self._features.write_files(features_from_totals(train.filter(here), members.filter(here), known)) if touched else {}
        features = {b: f for b, f in current["features"].items() if b not in touched} | rewritten

        files = covered.union(*new.values())
        rows = [("totals", b, self.buckets, f) for b, f in totals.items()] + [("features", b, self.buckets, f) for b, f in features.items()]
        rows += [("file", None, self.buckets, f) for f in sorted(files)]
        counts = added.agg(F.sum("_pay_rows"), F.sum("_use_rows")).first()
        changed = train.select("msno").distinct().join(added, "msno", "left_semi").count()
        publish_version(self.spark.createDataFrame(rows or [("none", None, self.buckets, None)], MANIFEST).coalesce(1), f"{self.path}/manifests")
        for folder in delta.values():  # merged into the totals
            remove_folder(self.spark, folder)
        return Intake(counts[0] or 0, counts[1] or 0, changed)


def refresh_report(spark: SparkSession, base: str, deliveries: dict[int, tuple[str, str]], path: str) -> DataFrame:
    """Take in numbered deliveries (folders of payment and log files) one after another.

    Labels and members come from ``base``; the feature table is kept under ``path``.
    Returns one row per delivery: what it brought, and the table's rows and totals after it.
    """
    store = DeliveredFeatures(spark, path)
    train, members = read_source(spark, base, "train"), read_source(spark, base, "members")
    out = []
    for number, (payments, logs) in deliveries.items():
        taken = store.take_in(train, members, payments, logs)
        after = store.read().agg(F.count("*"), F.sum("transaction_count"), F.sum("listening_day_count")).first()
        out.append((number, taken.payment_rows, taken.log_rows, taken.changed_subscribers, after[0], after[1] or 0, after[2] or 0))
    return spark.createDataFrame(
        out,
        "delivery int, payment_rows bigint, log_rows bigint, changed_subscribers bigint, "
        "feature_rows bigint, transactions bigint, listening_days bigint",
    )

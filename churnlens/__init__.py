"""churnlens: subscriber-retention analytics on Spark.

The library turns raw label, membership, payment and listening tables into a
cleaned feature table with one row per labelled subscriber, trains and
cross-validates class-weighted boosted-tree churn classifiers on it, scores
new records in batch or as a stream, and reports on data quality along the
way.  Every job is a DataFrame plan; nothing is collected to the driver
except small, bounded results (one row per grid point, one metric).

Packages:

* ``sources``   - declared raw schemas, readers and writers, model storage
* ``functions`` - column expressions: cleaning rules, hashing, request parsing
* ``operators`` - reusable DataFrame operators: totals, joins, splits, AUC,
  boosted trees, tuning, scoring
* ``plans``     - the end-to-end jobs and reports built from the operators
* ``streaming`` - Structured Streaming versions of the totals and scoring jobs
"""

FEATURE_COLUMNS = [
    # The model's fixed feature order.  The feature table stores
    # total_secs_played before total_unique_songs, so always select by name.
    "transaction_count",
    "total_plan_days",
    "total_amount_paid",
    "total_songs_completed",
    "total_songs_985_completed",
    "total_unique_songs",
    "total_secs_played",
    "listening_day_count",
    "age_cleaned",
    "is_male",
    "is_female",
]

__all__ = ["FEATURE_COLUMNS"]

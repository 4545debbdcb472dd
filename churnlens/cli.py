"""Command-line entry points, for ``python -m churnlens.cli`` or ``spark-submit churnlens/cli.py``.

    python -m churnlens.cli features --input s3a://bucket/raw --output s3a://bucket/features
    python -m churnlens.cli train --features s3a://bucket/features --output s3a://bucket/training \\
        --experiment churn --preset cluster
    python -m churnlens.cli score --input s3a://bucket/raw --runs s3a://bucket/training/runs \\
        --run-id <id> --output s3a://bucket/answers
"""

from __future__ import annotations

import argparse
import json
import logging

from churnlens.operators.tuning import CLUSTER_PRESET, LOCAL_PRESET, QUICK_PRESET
from churnlens.plans.features import run_feature_job
from churnlens.plans.serving import request_scoring_batch
from churnlens.plans.training import run_training_job
from churnlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    sub = parser.add_subparsers(dest="command", required=True)

    f = sub.add_parser("features", help="build and store the feature table")
    f.add_argument("--input", required=True, help="folder holding the raw tables")
    f.add_argument("--output", required=True, help="where to store the feature table")
    f.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    f.add_argument("--source", action="append", default=[], metavar="NAME=PATH", help="a source that lies elsewhere; may be repeated")

    t = sub.add_parser("train", help="tune, fit, evaluate and store the churn classifier")
    t.add_argument("--features", required=True, help="stored feature table")
    t.add_argument("--output", required=True, help="folder for models and the run table")
    t.add_argument("--experiment", default="churn")
    t.add_argument("--preset", default="local", choices=["quick", "local", "cluster"])

    s = sub.add_parser("score", help="answer every logged scoring request")
    s.add_argument("--input", required=True, help="folder holding score_requests")
    s.add_argument("--runs", required=True, help="run table")
    s.add_argument("--run-id", default=None)
    s.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"churnlens-{args.command}")
    if args.command == "features":
        counts = run_feature_job(spark, args.input, args.output, args.format, dict(s.split("=", 1) for s in args.source))
        print(json.dumps(counts))
    elif args.command == "train":
        preset = {"quick": QUICK_PRESET, "local": LOCAL_PRESET, "cluster": CLUSTER_PRESET}[args.preset]
        run = run_training_job(spark, args.features, args.output, args.experiment, preset)
        print(json.dumps(run.first().asDict()))
    else:
        request_scoring_batch(spark, args.input, args.runs, args.run_id, args.output)


if __name__ == "__main__":
    main()

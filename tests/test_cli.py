"""The command-line feature job stores the table and prints its stage counts."""

import json

from frames import data_dir

from churnlens.cli import main


def test_features_command(spark, tmp_path, capsys):
    out = tmp_path / "features"
    main(["features", "--input", data_dir("sf0.001"), "--output", str(out)])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["after_members"] == spark.read.parquet(str(out)).count()
    assert counts["labels"] == counts["after_payments"] == counts["after_usage"]

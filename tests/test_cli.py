"""The command line runs a job to Parquet and a refresh whose failing checks set the exit status."""

import os

from ledgerhouse.__main__ import main


def test_job_writes_its_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "top")
    assert main(["job", "report_top_countries", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert main(["job", "no_such_job", os.path.join(data_dir, "sf0.001")]) == 2


def test_refresh_fails_on_failing_checks_unless_lenient(data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    assert main(["refresh", source, str(tmp_path / "wh")]) == 1
    assert main(["refresh", source, str(tmp_path / "wh"), "--resume", "--lenient"]) == 0

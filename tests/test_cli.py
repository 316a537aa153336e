"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os

from tracetick.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "cluster_usage_series" in out and "job_catalog_build" in out


def test_run_one_job(spark, capsys):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert main(["run", "usage_at_instant", data, "--param", "t_us=605400000000", "--show", "1"]) == 0
    assert "605400000000" in capsys.readouterr().out

"""The command-line runner and the per-job output folders."""

from __future__ import annotations

import pytest

from tabforge import __main__ as runner
from tabforge import __version__
from tabforge.session import job_dir


def test_runner_saves_a_job_result(spark, small_dir, scratch):
    target = f"{scratch}/counts"
    runner.main(["plans.passengers.count_passengers_by_class_sex", small_dir, "--save", target])
    saved = spark.read.parquet(target)
    assert saved.columns == ["Pclass", "Sex", "passengers", "survivors"]
    assert saved.count() > 0
    # An existing folder is never overwritten.
    with pytest.raises(Exception):
        runner.main(["plans.passengers.count_passengers_by_class_sex", small_dir,
                     "--save", target])


def test_runner_passes_keyword_arguments(spark, small_dir, scratch, capsys):
    runner.main(["plans.passengers.first_passengers_by_id", small_dir, "n=3", "--show", "5"])
    out = capsys.readouterr().out
    assert "PassengerID" in out


def test_runner_rejects_a_bare_name():
    with pytest.raises(SystemExit):
        runner.main(["count_passengers_by_class_sex", "/nowhere"])


def test_job_folders_depend_on_job_inputs_and_version(spark):
    a = job_dir(spark, "job", "/data/one")
    assert a == job_dir(spark, "job", "/data/one")
    assert a != job_dir(spark, "job", "/data/two")
    assert a != job_dir(spark, "other", "/data/one")
    assert f"/tabforge/{__version__}/job/" in a

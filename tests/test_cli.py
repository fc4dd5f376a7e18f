"""The command line runs a job into a folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from routewise.__main__ import main
from routewise.jobs import catalogue


def test_catalogue_has_the_jobs():
    jobs = catalogue()
    assert {"project_ranking", "route_variants", "direction_asymmetry", "stream_distinct_observations"} <= set(jobs)


def test_runs_a_job(spark, small_dir, scratch):
    out = f"{scratch}/ranking"
    assert main(["project_ranking", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_nested_output_is_refused_as_csv(small_dir, scratch):
    with pytest.raises(SystemExit):
        main(["segment_series_daily", small_dir, f"{scratch}/nested", "--format", "csv"])


def test_an_existing_output_folder_is_left_alone(small_dir, scratch):
    out = f"{scratch}/taken"
    os.makedirs(out)
    kept = f"{out}/notes.txt"
    with open(kept, "w", encoding="utf-8") as f:
        f.write("kept")
    with pytest.raises(AnalysisException):
        main(["project_ranking", small_dir, out])
    assert os.listdir(out) == ["notes.txt"]

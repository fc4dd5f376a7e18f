"""Laws of the deduplication and audit jobs, over generated rows with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from routewise.plans import archive, audit
from routewise.sources.tables import SOURCE_TABLES

# The generated observations and the catalog below are made up for the test.
DAYS = [dt.datetime(2016, 3, 1) + dt.timedelta(hours=7 * i) for i in range(6)]


def test_presence_matrix_keeps_sources_with_only_system_tables(spark):
    catalog = spark.createDataFrame(
        [
            ("/x/a.accdb", "trips", "TABLE"),
            ("/x/a.accdb", "trips", "TABLE"),
            ("/x/a.accdb", "MSysObjects", "SYSTEM TABLE"),
            ("/x/b.accdb", "calendar", "TABLE"),
            ("/x/b.accdb", "Trips", "TABLE"),
            ("/x/c.accdb", "MSysObjects", "SYSTEM TABLE"),
        ],
        SOURCE_TABLES,
    )
    matrix = archive.table_status(catalog)
    assert matrix.columns == ["source", "Trips", "calendar", "trips"]
    got = {r.source: tuple(r)[1:] for r in matrix.collect()}
    assert got == {"a": (None, None, 1), "b": (1, 1, None), "c": (None, None, None)}
    report = {(r.source, r.table_name): r.status for r in archive.source_read_report(catalog).collect()}
    assert len(report) == 9
    assert report[("a", "trips")] == "present" and report[("c", "calendar")] == "missing"


def brute_force_presence(catalog_rows):
    """The presence matrix built row by row in Python: {source: {user table: 1}}."""
    matrix: dict = {}
    for path, table_name, table_type in catalog_rows:
        base = path.rsplit("/", 1)[-1]
        source = base[:-6] if len(base) > 6 else ""
        held = matrix.setdefault(source, {})
        if table_type == "TABLE":
            held[table_name] = 1
    names = sorted({t for held in matrix.values() for t in held})
    return names, {s: tuple(held.get(n) for n in names) for s, held in matrix.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_presence_matrix_matches_brute_force_on_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "source_tables.parquet")
    catalog = spark.read.parquet(path)
    names, want = brute_force_presence(
        [(r.path, r.table_name, r.table_type) for r in catalog.select("path", "table_name", "table_type").collect()]
    )
    matrix = archive.table_status(catalog)
    assert matrix.columns == ["source", *names]
    got = {r[0]: tuple(r)[1:] for r in matrix.collect()}
    assert got == want

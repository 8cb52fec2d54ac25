"""Merging late deliveries into the cell table."""

from __future__ import annotations

import datetime as dt

import pytest
from datasets import data_dir

from polder.plans import incremental, points
from polder.sources.cells_table import read_cells


def _rows(df):
    return sorted(tuple(r) for r in df.select("tile_id", "cx", "cy", "z_ground", "z_vegetation", "height").collect())


@pytest.mark.parametrize("cutoff", [dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
                                    dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)])
def test_merge_equals_full_build_and_repeats_change_nothing(spark, scratch, cutoff):
    root = data_dir("sf0.01")
    table = f"{scratch}/cells"
    merged = _rows(incremental.tile_cells_upsert(spark, root, table, cutoff))
    assert merged == _rows(points.cells_from_points(spark, root))
    incremental.merge_late(spark, root, table, cutoff)
    assert _rows(read_cells(spark, table)) == merged


def test_initial_table_holds_only_early_files(spark, scratch):
    root = data_dir("sf0.01")
    table = f"{scratch}/early"
    incremental.build_initial(spark, root, table, dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))
    early = read_cells(spark, table)
    assert early.count() < points.cells_from_points(spark, root).count()

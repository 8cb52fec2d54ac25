"""Session helpers: the checkpoint folder comes from the session setting."""

from __future__ import annotations

import os

from polder.session import broadcast_if_small, checkpoint_root, path_exists, work_dir, write_once


def test_checkpoint_root_follows_the_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/job-")


def test_write_once_round_trips_types(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "a")], "k long, v double, s string")
    back = write_once(df, os.path.join(scratch, "t"))
    assert back.schema == df.schema and back.collect() == df.collect()
    assert path_exists(spark, os.path.join(scratch, "t", "_SUCCESS"))


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in broadcast_if_small(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, 100)._jdf.queryExecution().logical().toString().lower()

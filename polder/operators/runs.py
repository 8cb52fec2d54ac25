"""The conversion log: run status per sheet and the sheets still to convert.

Log rows may arrive twice (same ``event_id``, identical row); every count is
over distinct events. Status text is compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.sources.listing import select_point_files


def normalised_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def is_done(status: Column, finished_at: Column) -> Column:
    return (status == F.lit("done")) & finished_at.isNotNull()


def run_status(runs: DataFrame) -> DataFrame:
    """Latest state, distinct events, last success and open runs per sheet.

    The latest event is the greatest ``(started_at, attempt, event_id)``;
    ``max_by`` picks it inside one partial-then-final aggregate, without a
    window over each sheet's whole history.
    """
    events = runs.dropDuplicates(["event_id"]).withColumn("_status", normalised_status())
    order = F.struct("started_at", "attempt", "event_id")
    return events.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max_by("_status", order).alias("last_status"),
        F.max_by("started_at", order).alias("last_started_at"),
        F.max(F.when(is_done(F.col("_status"), F.col("finished_at")), F.col("finished_at"))).alias("last_done_at"),
        F.count_if((F.col("_status") == "started") & F.col("finished_at").isNull()).alias("open_runs"),
    )


def last_done(runs: DataFrame) -> DataFrame:
    """Latest finish of a successful run per sheet (repeats cannot change a maximum)."""
    status = normalised_status()
    return (
        runs.where(is_done(status, F.col("finished_at")))
        .groupBy("tile_id")
        .agg(F.max("finished_at").alias("last_done_at"))
    )


def pending_tiles(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Sheets never converted, or given point files after their last successful run."""
    files = select_point_files(listing).groupBy("tile_id").agg(
        F.max("delivered_at").alias("latest_delivery"),
        F.count(F.lit(1)).alias("files"),
    )
    done = last_done(runs)
    return (
        files.join(done, "tile_id", "left")
        .where(F.col("last_done_at").isNull() | (F.col("latest_delivery") > F.col("last_done_at")))
        .select("tile_id", "latest_delivery", "last_done_at", "files")
    )

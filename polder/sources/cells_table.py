"""The persisted cell table: Parquet, partitioned by map sheet.

Writing uses dynamic partition overwrite, so rewriting a sheet replaces exactly
that sheet's cells and leaves every other sheet untouched. Each sheet's folder
is replaced atomically by the commit protocol, so a failed or retried task
never leaves half a sheet behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder import schemas


def write_cells(cells: DataFrame, path: str) -> None:
    """Write (or rewrite) the sheets present in ``cells`` below ``path``."""
    spark = cells.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Range partitioning on (tile_id, cx) gives every task a contiguous
        # stretch of one or a few sheets: few files per sheet, and a sheet
        # with very many cells is still spread over several tasks.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (
            cells.select([F.col(f.name).cast(f.dataType) for f in schemas.CELLS])
            .repartitionByRange(n, "tile_id", "cx")
            .sortWithinPartitions("tile_id", "cx", "cy")
            .write.mode("overwrite")
            .partitionBy("tile_id")
            .parquet(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the cell table back with its declared schema."""
    return spark.read.schema(schemas.CELLS).parquet(path).select(*schemas.CELLS.fieldNames())

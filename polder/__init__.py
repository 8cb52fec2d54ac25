"""polder: airborne laser survey and aerial imagery processing on Spark.

Points, pixels and polygons are DataFrames. Operators are plain functions over
DataFrames or Columns and compose with ``DataFrame.transform``; every step runs
on executors, for all map sheets and scenes at once.

Packages:

- ``polder.functions``: column expressions (cell snapping, height codes, NDVI,
  stretch, row percentiles, affine transforms, the WGS84 to RD polynomial,
  point-in-polygon tests).
- ``polder.sources``: reading the survey tables with declared schemas, file
  listings, GeoJSON region uploads, LAS and GeoTIFF file codecs.
- ``polder.operators``: cells, gap filling, rasters, mosaics, resampling,
  region joins, stretch bounds, connected patches, quality checks.
- ``polder.plans``: the end-to-end jobs, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
- ``polder.streaming``: Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"

"""Choosing point files from a delivery listing and naming outputs."""

from __future__ import annotations

from polder.sources.listing import is_point_file, output_names, select_point_files


def test_point_file_rules(spark):
    names = [
        "/d/C_24HZ2.LAZ",
        "/d/C_24HN1.LAZ",
        "/d/c_30en2.laz",
        "/d/T1_99_empty.LAZ",
        "/d/T1_preview.tif",
        "/d/T1_meta.xml",
        "/d/T1_hn1.laz",
        "/d/laz_in_name.tif",
        None,
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(is_point_file("file_name")).collect()]
    assert got == [True, False, True, False, False, False, False, False, False]


def test_extra_exclusions_are_exact(spark):
    df = spark.createDataFrame([(1, "/a/x_01.LAZ"), (2, "/a/x_02.laz")], "file_id long, file_name string")
    kept = [r.file_id for r in select_point_files(df, ["/a/x_01.LAZ", "x_02.laz"]).collect()]
    assert kept == [2]


def test_output_names_change_only_the_final_suffix(spark):
    points = spark.createDataFrame([(1, "/d/a.laz.LAZ")], "file_id long, file_name string")
    scenes = spark.createDataFrame([(2, "/img/x.tif.tif"), (3, "/img/y.TIF")], "raster_id long, file_name string")
    rows = {r.source_id: r for r in output_names(points, scenes).collect()}
    assert rows[1].base == "a.laz.LAZ" and rows[1].height_name == "a.laz.tif"
    assert rows[1].enriched_name is None and rows[1].ndvi_name is None
    assert rows[2].enriched_name == "x.tif_ndvi_height.tif" and rows[2].ndvi_name == "x.tif_ndvi_only.tif"
    assert rows[3].enriched_name == "y.TIF"


def test_list_files_uses_globs_and_exclusions(spark, scratch):
    import os

    # File names made up for the test.
    for name in ["C_24HZ2.LAZ", "C_24HN1.LAZ", "C_24HZ1.LAZ", "c_30en2.laz", "x_99_empty.LAZ"]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(b"x")
    from polder.sources.listing import list_files

    # The class excludes one final character, not the suffix "HN1".
    names = sorted(os.path.basename(r.path) for r in list_files(spark, scratch, "*[!HN1].LAZ").collect())
    assert names == ["C_24HZ2.LAZ", "x_99_empty.LAZ"]
    kept = sorted(os.path.basename(r.path) for r in list_files(spark, scratch, "*", exclude=["_empty.LAZ"]).collect())
    assert "x_99_empty.LAZ" not in kept and len(kept) == 4


def test_strict_band_check_fails_on_three_bands(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from polder.operators.scenes import check_band_count

    rows = [(1, "scene", "/a.tif", 4), (2, "scene", "/b.tif", 3)]
    df = spark.createDataFrame(rows, "raster_id long, kind string, file_name string, band_count int")
    assert check_band_count(df.where("raster_id = 1")).count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        check_band_count(df).collect()


def test_command_line_lists_every_registered_job():
    from polder.__main__ import available_jobs

    jobs = available_jobs()
    for name in ["tile_cells", "enrich_scenes", "mosaic_crop_heights", "gap_filled_heights", "canopy_patches"]:
        assert name in jobs
    assert "write_enriched_scenes" not in jobs


def test_command_line_runs_a_job(spark, scratch):
    from datasets import data_dir

    from polder.__main__ import main

    out = f"{scratch}/class_counts"
    assert main(["run", "class_counts", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", data_dir("sf0.001")]) == 2

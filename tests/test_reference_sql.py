"""Every job with an exact SQL statement of its result, checked against DuckDB."""

from __future__ import annotations

import pytest
from compare import diff
from datasets import data_dir

from polder.plans import deliveries, incremental, points, quality, regions, scenes

CASES = {
    "tile_cells": (points.tile_cells, points.CELLS_SQL),
    "height_raster": (points.height_raster, points.HEIGHT_RASTER_SQL),
    "tile_raster_grids": (points.tile_raster_grids, points.RASTER_GRIDS_SQL),
    "tile_cells_upsert": (incremental.tile_cells_upsert, points.CELLS_SQL),
    "densify_height_raster": (points.densify_height_raster, points.DENSE_RASTER_SQL),
    "missing_height_count": (points.missing_height_count, points.MISSING_HEIGHTS_SQL),
    "sheet_height_summary": (points.sheet_height_summary, points.SHEET_SUMMARY_SQL),
    "height_code_histogram": (points.height_code_histogram, points.CODE_HISTOGRAM_SQL),
    "class_counts": (points.class_counts, points.CLASS_COUNTS_SQL),
    "surface_model": (points.surface_model, points.SURFACE_MODEL_SQL),
    "points_above_ground": (points.points_above_ground, points.ABOVE_GROUND_SQL),
    "scene_shift": (scenes.scene_shift, scenes.SCENE_SHIFT_SQL),
    "building_heights": (points.building_heights, points.BUILDING_HEIGHTS_SQL),
    "seam_cells": (points.seam_cells, points.SEAM_CELLS_SQL),
    "void_cells": (points.void_cells, points.VOID_CELLS_SQL),
    "cell_neighbours": (points.cell_neighbours, points.CELL_NEIGHBOURS_SQL),
    "select_point_files": (deliveries.select_point_files, deliveries.SELECTED_FILES_SQL),
    "output_file_names": (deliveries.output_file_names, deliveries.OUTPUT_NAMES_SQL),
    "run_status": (deliveries.run_status, deliveries.RUN_STATUS_SQL),
    "pending_tiles": (deliveries.pending_tiles, deliveries.PENDING_TILES_SQL),
    "delivery_timeline": (deliveries.delivery_timeline, deliveries.DELIVERY_TIMELINE_SQL),
    "validate_scene_headers": (deliveries.validate_scene_headers, deliveries.SCENE_HEADERS_SQL),
    "ndvi_raster": (scenes.ndvi_raster, scenes.NDVI_SQL),
    "ndvi_raster_unsigned_parity": (scenes.ndvi_raster_unsigned_parity, scenes.NDVI_UNSIGNED_SQL),
    "stretch_bounds": (scenes.stretch_bounds, scenes.STRETCH_BOUNDS_SQL),
    "stretch_scene_bands": (scenes.stretch_scene_bands, scenes.STRETCH_BANDS_SQL),
    "band_percentile": (scenes.band_percentile, scenes.BAND_PERCENTILE_SQL),
    "band_histograms": (scenes.band_histograms, scenes.BAND_HISTOGRAMS_SQL),
    "scene_quality": (scenes.scene_quality, scenes.SCENE_QUALITY_SQL),
    "latest_scene_per_grid": (scenes.latest_scene_per_grid, scenes.LATEST_SCENE_SQL),
    "ndvi_change": (scenes.ndvi_change, scenes.NDVI_CHANGE_SQL),
    "scene_mosaic": (scenes.scene_mosaic, scenes.SCENE_MOSAIC_SQL),
    "enrich_scenes": (scenes.enrich_scenes, scenes.ENRICHED_SQL),
    "ndvi_height_raster": (scenes.ndvi_height_raster, scenes.NDVI_HEIGHT_SQL),
    "height_ndvi_crosstab": (scenes.height_ndvi_crosstab, scenes.CROSSTAB_SQL),
    "resample_heights_to_grid": (scenes.resample_heights_to_grid, scenes.RESAMPLE_SQL),
    "enrich_scenes_from_points": (scenes.enrich_scenes_from_points, scenes.SHEET_CODES_SQL),
    "cell_height_ndvi": (scenes.cell_height_ndvi, scenes.CELL_HEIGHT_NDVI_SQL),
    "height_change": (scenes.height_change, scenes.HEIGHT_CHANGE_SQL),
    "scene_sheet_overlap": (scenes.scene_sheet_overlap, scenes.SCENE_SHEET_OVERLAP_SQL),
    "pixel_centres_xyz": (scenes.pixel_centres_xyz, scenes.PIXEL_CENTRES_SQL),
    "height_overview": (scenes.height_overview, scenes.HEIGHT_OVERVIEW_SQL),
    "duplicate_points": (quality.duplicate_points, quality.DUPLICATE_POINTS_SQL),
    "point_density": (quality.point_density, quality.POINT_DENSITY_SQL),
    "strip_alignment": (quality.strip_alignment, quality.STRIP_ALIGNMENT_SQL),
    "validate_points": (quality.validate_points, quality.QUARANTINE_SQL),
    "parse_regions": (regions.parse_regions, regions.PARSED_REGIONS_SQL),
    "regions_in_grid_crs": (regions.regions_in_grid_crs, regions.GRID_REGIONS_SQL),
    "region_area": (regions.region_area, regions.REGION_AREA_SQL),
    "sheets_for_region": (regions.sheets_for_region, regions.SHEETS_FOR_REGION_SQL),
    "canopy_cover_by_region": (regions.canopy_cover_by_region, regions.CANOPY_COVER_SQL),
    "ndvi_zonal_stats": (regions.ndvi_zonal_stats, regions.NDVI_ZONAL_SQL),
    "crop_scenes_to_regions": (regions.crop_scenes_to_regions, regions.CROP_SCENES_SQL),
    "mosaic_crop_heights": (regions.mosaic_crop_heights, regions.MOSAIC_CROP_SQL),
    "points_to_region_raster": (regions.points_to_region_raster, regions.POINTS_TO_REGION_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    root = data_dir(dataset)
    problem = diff(job(spark, root), root, sql)
    assert problem is None, problem

"""DataFrame operators: cells, gap filling, rasters, regions, bands, patches, checks."""

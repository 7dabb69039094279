"""Readers and writers: source tables, catalog tables, GeoParquet and GeoJSON."""

"""Column functions for geometry, grid tessellation, GeoJSON serialization, timestamps and ratios."""

"""Column expressions for string parsing, geographic coordinates, geometry, styles and GeoJSON."""

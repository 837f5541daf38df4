"""Spatial operators. Points are DataFrames with valid `lat` and `lon` coordinates in degrees."""

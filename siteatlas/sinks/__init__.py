"""Writers for CSV, GeoJSON and map layers.

Each sink writes to a new directory and fails if it already exists. Wrap it in `storage.versions.publish` to let
reruns replace the output.
"""

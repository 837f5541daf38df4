"""Spatial extents of grouped geometries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.geometry import bounds, centroid
from siteatlas.functions.means import mean
from siteatlas.functions.names import Names, to_name_list, quoted


def compute_extents(df: DataFrame, by: Names = ()) -> DataFrame:
    """Compute each group's row count (`features`), drawable geometry count (`drawn`), bounding box and centre.

    The centre is the unweighted mean of the centroids, with latitude first as map views expect.
    """
    geometry = F.col("geometry")
    (min_x, min_y, max_x, max_y), (x, y) = bounds(geometry), centroid(geometry)
    return df.groupBy(*map(quoted, to_name_list(by))).agg(
        F.count("*").alias("features"),
        F.count(geometry["x1"]).alias("drawn"),
        F.min(min_x).alias("min_x"),
        F.min(min_y).alias("min_y"),
        F.max(max_x).alias("max_x"),
        F.max(max_y).alias("max_y"),
        mean(y).alias("centre_lat"),
        mean(x).alias("centre_lon"),
    )

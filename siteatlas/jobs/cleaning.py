"""Data quality jobs that split a table into valid and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.analysis.quality import with_rule_violations
from siteatlas.analysis.reports import with_site_point
from siteatlas.functions.geometry import WGS84, to_web_mercator
from siteatlas.jobs.exports import export_tables
from siteatlas.operators.casting import (
    is_any_malformed,
    cast_measures,
    validate_numeric_measures,
)
from siteatlas.schema import MEASURES
from siteatlas.storage.scratch import materialize, write_table
from siteatlas.storage.versions import publish


def cast_readings(
    readings: DataFrame, output_path: str, *, strict: bool = False
) -> list[DataFrame]:
    """Publish and return `typed`, with numeric measures, and `quarantine`, with the malformed rows unchanged.

    With `strict`, a malformed measure fails the run instead.
    """
    if strict:
        validate_numeric_measures(readings, MEASURES)
    typed = (
        cast_measures(readings, MEASURES)
        .filter("NOT quarantined")
        .select(*readings.columns)
    )
    return export_tables(
        output_path, typed=typed, quarantine=readings.filter(is_any_malformed(MEASURES))
    )


def validate_relations(
    relations: DataFrame, sites: DataFrame, output_path: str
) -> list[DataFrame]:
    """Publish and return the `clean` relations and a `quarantine` of invalid ones, with the `rules` each violates."""
    validated = materialize(with_rule_violations(relations, sites))
    is_clean = F.size("rules") == 0
    return export_tables(
        output_path,
        clean=validated.filter(is_clean).drop("rules"),
        quarantine=validated.filter(~is_clean),
    )


def project_sites(sites: DataFrame, output_path: str, srid: int = WGS84) -> DataFrame:
    """Publish and return the sites with a Web Mercator `geometry`. Rows where it is null also go to `unprojected`.

    `srid` is the source CRS of the `lat` and `lon` strings.
    """
    projected = with_site_point(sites, srid).withColumn(
        "geometry", to_web_mercator(F.col("geometry"))
    )
    with publish(sites.sparkSession, output_path) as folder:
        stored = write_table(projected, f"{folder}/sites")
        stored.filter("geometry IS NULL").drop("geometry").write.parquet(
            f"{folder}/unprojected"
        )
    return stored

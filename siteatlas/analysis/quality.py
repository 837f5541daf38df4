"""Data quality checks to run before a report: cast failures, unmatched join keys and conflicting records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.analysis.terms import has_valid_endpoints, parse_numeric_columns
from siteatlas.functions.globe import distance_m, is_valid_position
from siteatlas.functions.names import column, columns
from siteatlas.functions.text import normalise_id, number
from siteatlas.operators.frames import with_columns_no_pushdown, union_all
from siteatlas.operators.joins import hot_keys_from_counts, lookup, salted_lookup
from siteatlas.operators.keyed import dedupe_by_key
from siteatlas.operators.ranking import get_first_rows
from siteatlas.schema import RELATION_HEADERS, RELATION_NUMBERS
from siteatlas.storage.scratch import materialize, materialize_measured


def preview_tables(tables: Mapping[str, DataFrame], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` of each table by `row_no`, with the other columns concatenated with `|`."""

    def preview_table(name: str, table: DataFrame) -> DataFrame:
        cells = (
            F.coalesce(cell.cast("string"), F.lit("null"))
            for cell in columns(table.drop("row_no").columns)
        )
        first_rows = get_first_rows(table, "row_no", n_rows)
        return first_rows.select(
            F.lit(name).alias("table_name"),
            "row_no",
            F.concat_ws("|", *cells).alias("cells"),
        )

    rank = F.row_number().over(Window.partitionBy("table_name").orderBy("row_no"))
    previews = union_all(preview_table(name, table) for name, table in tables.items())
    return previews.select("table_name", rank.alias("row_rank"), "row_no", "cells")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's string columns: null, empty, numeric and distinct counts, numeric range and max length.

    Each table is scanned once. Values are counted first, so each distinct value is parsed only once.
    """
    spark = next(iter(tables.values())).sparkSession
    column_labels, unpivoted_dfs = [], []
    for table_name, table in tables.items():
        string_cols = [
            name for name, type_name in table.dtypes if type_name == "string"
        ]
        values = table.select(
            F.posexplode(F.array(*map(column, string_cols)).cast("array<string>"))
        )
        unpivoted_dfs.append(
            values.selectExpr(
                f"pos + {len(column_labels)} AS place", "col AS value", "1 AS n"
            )
        )
        column_labels += [(table_name, name) for name in string_cols]
    # Add a zero-count placeholder row per column so that the columns of empty tables still appear in the result.
    unpivoted_dfs.append(
        spark.range(len(column_labels), numPartitions=1).selectExpr(
            "int(id) AS place", "NULL AS value", "0 AS n"
        )
    )

    value_counts = (
        union_all(unpivoted_dfs).groupBy("place", "value").agg(F.sum("n").alias("n"))
    )
    summary = (
        value_counts.withColumn("number", number("value"))
        .groupBy("place")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
            F.expr("sum(IF(number IS NULL, 0, n)) AS n_numbers"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    table_names, column_names = (
        F.get(F.lit(list(names)), "place") for names in zip(*column_labels)
    )
    return summary.select(
        table_names.alias("table_name"), column_names.alias("column_name"), "*"
    ).drop("place")


def reconcile_ids(
    ids: DataFrame, sites: DataFrame, readings: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return every id found in any input, with its row count in each and a `status` explaining blanks in the report."""
    id_sources = {
        "list_rows": ids.select("site_id"),
        "info_rows": sites.select("site_id"),
        "measurement_rows": readings.select("site_id"),
        "source_rows": relations.selectExpr("source_id AS site_id"),
        "target_rows": relations.selectExpr("target_id AS site_id"),
    }
    all_ids = union_all(
        table.withColumn("place", F.lit(index))
        for index, table in enumerate(id_sources.values())
    )
    counts = (
        F.count_if(F.col("place") == index).alias(name)
        for index, name in enumerate(id_sources)
    )
    status = """CASE
        WHEN list_rows = 0 THEN 'unlisted'
        WHEN info_rows = 0 AND measurement_rows = 0 THEN 'unknown'
        WHEN info_rows = 0 THEN 'no_location'
        WHEN measurement_rows = 0 THEN 'no_measurements'
        ELSE 'complete' END"""
    return (
        all_ids.filter("site_id IS NOT NULL")
        .groupBy("site_id")
        .agg(*counts)
        .withColumn("status", F.expr(status))
    )


def suggest_ids(ids: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the known ids that match each listed id missing from `sites` once normalised, and suggest a unique match."""
    all_ids = ids.selectExpr("site_id", "false AS is_known").union(
        sites.selectExpr("site_id", "true")
    )
    distinct_ids = (
        all_ids.filter("site_id IS NOT NULL")
        .groupBy("site_id")
        .agg(F.max("is_known").alias("is_known"))
    )
    known, unmatched = (
        with_columns_no_pushdown(
            distinct_ids.filter(condition).select("site_id"),
            clean_id=normalise_id("site_id"),
        )
        for condition in ("is_known", "NOT is_known")
    )
    candidates = known.groupBy("clean_id").agg(
        F.count("*").alias("n_candidates"),
        F.when(F.count("*") == 1, F.min("site_id")).alias("suggestion"),
    )
    return lookup(unmatched, candidates, "clean_id").fillna(0, ["n_candidates"])


def find_location_conflicts(sites: DataFrame) -> DataFrame:
    """Return ids with conflicting location rows, and the maximum distance of a valid position from the first row's."""
    variants = (
        sites.filter("site_id IS NOT NULL")
        .groupBy("site_id", "lat", "lon")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("row_no"))
    )
    variants = with_columns_no_pushdown(
        variants, **parse_numeric_columns("lat", "lon")
    ).withColumn("is_valid", is_valid_position("lat", "lon"))
    first_positions = variants.groupBy("site_id").agg(
        F.count("*").alias("n_variants"),
        F.expr("min_by(IF(is_valid, lat, NULL), row_no) AS kept_lat"),
        F.expr("min_by(lon, row_no) AS kept_lon"),
    )
    shift_m = F.when(
        F.col("is_valid"), distance_m("kept_lat", "kept_lon", "lat", "lon")
    )
    return (
        lookup(variants, first_positions.filter("n_variants > 1"), "site_id", "inner")
        .groupBy("site_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.min("row_no").alias("kept_row_no"),
            F.expr("sum(IF(is_valid, n_rows, 0)) AS n_valid"),
            F.max(shift_m).alias("max_shift_m"),
        )
    )


def unplaced_sites(sites: DataFrame) -> DataFrame:
    """Return the sites that can't be mapped, with their first row's `problem` and a fallback position if one exists.

    The fallback is the first row's corrected position if its latitude and longitude were swapped, and otherwise the
    position in the site's first valid row.
    """
    parsed = with_columns_no_pushdown(
        sites.filter("site_id IS NOT NULL"), y=number("lat"), x=number("lon")
    )
    is_valid = is_valid_position("y", "x")
    is_swapped = is_valid_position("x", "y")
    problem = (
        F.when(is_valid, None)
        .when(is_swapped, "swapped")
        .when(F.expr("lat IS NULL OR lon IS NULL"), "missing")
        .when(F.expr("y IS NULL OR x IS NULL"), "malformed")
        .when(F.expr("y = 0 AND x = 0"), "zero")
        .otherwise("out_of_range")
    )
    first_valid = F.expr("min(struct(row_no, lat, lon)) FILTER (WHERE problem IS NULL)")
    validated = parsed.select(
        "site_id", "row_no", "lat", "lon", problem.alias("problem")
    )
    invalid_sites = dedupe_by_key(
        validated, "site_id", "row_no", valid=first_valid
    ).filter("problem IS NOT NULL")
    return invalid_sites.selectExpr(
        *validated.columns,
        "IF(problem = 'swapped', lon, valid.lat) AS usable_lat",
        "IF(problem = 'swapped', lat, valid.lon) AS usable_lon",
    )


def with_rule_violations(relations: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `rules`, the sorted names of the validation rules that each relation violates.

    Duplicate relations violate the same rules, so only distinct relations are validated. The input is scanned twice:
    once to deduplicate it and once to join the results back.
    """
    keyed = relations.withColumn("cells", F.struct(*RELATION_HEADERS))
    deduped, n_rows = materialize_measured(
        keyed.groupBy("cells").agg(
            F.min("row_no").alias("row_no"), F.count("*").alias("count")
        ),
        F.sum("count"),
    )
    violations = _find_rule_violations(deduped.select("row_no", "cells.*"), sites)
    flagged = deduped.join(violations, "row_no", "left").filter(
        "rules IS NOT NULL OR count > 1"
    )
    violation_lookup = materialize(
        flagged.selectExpr("cells", "row_no AS first_row", "rules")
    )
    validated = lookup(
        keyed,
        violation_lookup,
        "cells",
        hot=hot_keys_from_counts(deduped, "cells", n_rows or 0),
    )
    rules = F.expr(
        "sort_array(concat(coalesce(rules, array()), IF(row_no > first_row, array('repeated'), array())))"
    )
    return validated.select(*columns(relations.columns), rules.alias("rules"))


def _find_rule_violations(relations: DataFrame, sites: DataFrame) -> DataFrame:
    row_checks = relations.withColumns(parse_numeric_columns(*RELATION_NUMBERS)).select(
        "row_no",
        _explode_violations(
            missing_id=F.expr("source_id IS NULL OR target_id IS NULL"),
            bad_position=~has_valid_endpoints(),
            bad_type=F.expr(
                "(rel_type = concat(source_type, '->', target_type)) IS NOT TRUE"
            ),
            bad_strength=F.expr("(strength >= 0) IS NOT TRUE"),
        ),
    )
    violations = row_checks.unionByName(
        _find_location_violations(relations, sites)
    ).filter("rule_name IS NOT NULL")
    return violations.groupBy("row_no").agg(
        F.sort_array(F.collect_set("rule_name")).alias("rules")
    )


def _find_location_violations(relations: DataFrame, sites: DataFrame) -> DataFrame:
    endpoints = relations.selectExpr(
        "row_no",
        "stack(2, source_id, source_lat, source_lon, target_id, target_lat, target_lon) AS (site_id, lat, lon)",
    ).filter("site_id IS NOT NULL")
    # Most of a site's relations have the same position, so validate each distinct endpoint only once.
    endpoints = endpoints.selectExpr("row_no", "struct(site_id, lat, lon) AS end")
    distinct_endpoints = with_columns_no_pushdown(
        endpoints.select("end").distinct().select("end", "end.*"),
        **parse_numeric_columns("lat", "lon"),
    )
    known_positions = with_columns_no_pushdown(
        sites.select("site_id", "lat", "lon"), **parse_numeric_columns("lat", "lon")
    ).distinct()
    unmatched = lookup(
        distinct_endpoints, known_positions, ["site_id", "lat", "lon"], "anti"
    )
    checked = lookup(
        unmatched, sites.selectExpr("site_id", "true AS is_known").distinct(), "site_id"
    )
    rule = F.when(F.isnull("is_known"), "unknown_site").when(
        is_valid_position("lat", "lon"), "position_mismatch"
    )
    violations = materialize(
        checked.select("end", rule.alias("rule_name")).filter("rule_name IS NOT NULL")
    )
    return salted_lookup(endpoints, violations, "end", "inner").drop("end")


def _explode_violations(**rules: Column) -> Column:
    """Explode into one row per rule, containing the rule's name if it is violated and null otherwise."""
    return F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    ).alias("rule_name")

"""Type inference and casting for string columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.errors import InputError
from siteatlas.functions.names import Names, column, to_name_list
from siteatlas.functions.text import is_malformed, number, whole_number
from siteatlas.operators.frames import with_columns_no_pushdown

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
INFERRED_TYPES = ("bigint", "double", "string")


def is_any_malformed(measure_cols: Names) -> Column:
    """Return whether any of the string columns holds a non-null, non-numeric value."""
    return reduce(or_, map(is_malformed, to_name_list(measure_cols)))


def cast_measures(df: DataFrame, measure_cols: Names) -> DataFrame:
    """Cast string measure columns to double, preserving values that fail to parse.

    A malformed value is moved to `bad_<measure>` and sets the row's `quarantined` flag.
    """
    measure_cols = to_name_list(measure_cols)
    raw_values = {f"bad_{name}": column(name) for name in measure_cols}
    typed_df = with_columns_no_pushdown(
        df.withColumns(raw_values), **{name: number(name) for name in measure_cols}
    )
    malformed_values = {
        f"bad_{name}": F.when(column(name).isNull(), column(f"bad_{name}"))
        for name in measure_cols
    }
    return typed_df.select(
        *map(column, df.columns),
        *(value.alias(name) for name, value in malformed_values.items()),
        F.coalesce(*malformed_values.values()).isNotNull().alias("quarantined"),
    )


def validate_numeric_measures(df: DataFrame, measure_cols: Names) -> None:
    """Raise `InputError` with an example row if any measure is malformed."""
    invalid_row = df.filter(is_any_malformed(measure_cols)).first()
    if invalid_row is not None:
        raise InputError(f"Malformed measure in {invalid_row.asDict()}")


def inferred_type(name: str, where: Column | None = None) -> Column:
    """Aggregate a string column to the narrowest type that fits all its values, or `string` if there are no rows.

    Nulls and empty strings are treated as missing. An integer column with missing values is inferred as `double`.
    If `where` is given, only matching rows are considered.
    """
    value = column(name)
    type_rank = (
        F.when(whole_number(name).isNotNull(), 0)
        .when(value.isNull() | (value == "") | number(name).isNotNull(), 1)
        .otherwise(2)
    )
    max_rank = F.max(type_rank if where is None else F.when(where, type_rank))
    return F.get(F.lit(list(INFERRED_TYPES)), F.coalesce(max_rank, F.lit(2)))


def infer_cell_types(records: DataFrame, by: Names = ()) -> DataFrame:
    """Infer a `types` array for each group, with one type per position in the `cells` array."""
    group_cols = to_name_list(by)
    cells_by_position = records.select(
        *group_cols, F.posexplode("cells").alias("place", "cell")
    ).groupBy(*group_cols, "place")
    types_df = cells_by_position.agg(inferred_type("cell").alias("type"))
    return types_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("place", "type")))["type"].alias("types")
    )


def typed_cells(names: Column, cells: Column, types: Column) -> Column:
    """Map each name to its cell cast to the inferred type, or to null if the cell is missing.

    Values are stored as variants, so types can differ between rows.
    """

    def cast_cell(cell: Column, target_type: Column) -> Column:
        cast_exprs = (
            F.when(target_type == type_name, cell.try_cast(type_name).cast("variant"))
            for type_name in INFERRED_TYPES
        )
        return F.when(cell != "", F.coalesce(*cast_exprs))

    return F.map_from_arrays(names, F.zip_with(cells, types, cast_cell))


def infer_types(df: DataFrame, col_names: Names) -> DataFrame:
    """Cast each given string column to the type inferred from all its values. Requires one extra table scan."""
    col_names = to_name_list(col_names)
    types = df.agg(*map(inferred_type, col_names)).first()
    return df.withColumns(
        {
            name: column(name).try_cast(type_name)
            for name, type_name in zip(col_names, types)
        }
    )

import itertools
import re
import unicodedata

import pyarrow as pa
import pytest

from siteatlas import InputError
from siteatlas.functions.names import dedupe_names
from siteatlas.functions.text import day, number, whole_number
from siteatlas.operators.casting import (
    cast_measures,
    infer_types,
    validate_numeric_measures,
)
from siteatlas.plans.quality import unmatched_id_suggestions
from tests import brute_force, odd_tables
from tests.building import read_parquet_rows
from tests.comparing import assert_same_rows


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"a.b": pa.array(texts, pa.string())}))
    return [value for (value,) in df.select(column_fn("a.b")).collect()]


def test_number_matches_reference_on_all_short_strings(spark):
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01.+-eEd \t", repeat=length)
    ]
    texts = [
        *short_strings,
        *odd_tables.VALID_NUMBERS,
        *odd_tables.INVALID_NUMBERS,
        "-0X1P3",
        "9" * 299,
        "9" * 308,
        "9" * 310,
        "1e-999",
    ]
    assert evaluate(spark, number, texts) == [
        brute_force.number(text) for text in texts
    ]


def test_day_parses_only_valid_dates(spark):
    years = ("0001", "1582", "1900", "2024")
    date_strings = [
        f"{year}/{month}/{day_of_month}"
        for year in years
        for month in range(14)
        for day_of_month in range(33)
    ]
    texts = [
        *date_strings,
        *odd_tables.VALID_DATES,
        *odd_tables.INVALID_DATES,
        "2026/1/2 3",
        "２０２６/1/2",
        "9999/12/31",
    ]
    assert evaluate(spark, day, texts) == [brute_force.day(text) for text in texts]


def test_whole_number_must_fit_64_bits(spark):
    texts = [
        " 007 ",
        "+1",
        "-9223372036854775808",
        "9223372036854775808",
        "1.0",
        "1e2",
        "",
    ]
    assert evaluate(spark, whole_number, texts) == [
        7,
        1,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_duplicate_names_get_numeric_suffixes():
    assert dedupe_names(["A", "B", "A", "A"]) == ["A", "B", "A.1", "A.2"]


def test_type_inference_uses_all_rows(spark):
    df = spark.createDataFrame(
        [("1", "1", "1", "1"), ("02", None, "2.5", "x")],
        ["whole", "gap", "a.b", "text"],
    )
    typed_df = infer_types(df, df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert_same_rows(typed_df, [(1, 1.0, 1.0, "1"), (2, None, 2.5, "x")])


def test_casting_distinguishes_malformed_values_from_null(spark):
    df = spark.createDataFrame([("1",), (None,), ("abc",)], ["v"])
    assert_same_rows(
        cast_measures(df, "v"),
        [(1.0, None, False), (None, None, False), (None, "abc", True)],
    )
    with pytest.raises(InputError, match="abc"):
        validate_numeric_measures(df, "v")


def test_suggestions_match_on_normalized_id(spark, data_dir):
    def normalize_id(site_id):
        text = re.sub(
            "[a-z]",
            lambda match: match[0].upper(),
            unicodedata.normalize("NFKC", site_id).strip(" "),
        )
        text = text.removesuffix(".0")
        return text.lstrip("0") or text[-1:]

    listed_ids, known_ids = (
        {row[1] for row in read_parquet_rows(data_dir, name)} - {None}
        for name in ("id_list", "site_info")
    )
    candidates = brute_force.group_by_key(
        (normalize_id(site_id), site_id) for site_id in known_ids
    )
    matches = (
        (site_id, candidates[normalize_id(site_id)])
        for site_id in listed_ids - known_ids
    )
    expected = [
        (
            site_id,
            normalize_id(site_id),
            len(matched_ids),
            matched_ids[0] if len(matched_ids) == 1 else None,
        )
        for site_id, matched_ids in matches
    ]
    assert expected
    assert_same_rows(unmatched_id_suggestions(spark, data_dir), expected)

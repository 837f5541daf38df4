"""Tests for reading large CSV files. The malformed files here are synthetic test data."""

import itertools
import random
from functools import partial

import pytest

from siteatlas import InputError
from siteatlas.session import scoped_settings
from siteatlas.sources import csv_scan
from siteatlas.sources.csv_scan import scan_csv, scan_files
from siteatlas.sources.files import (
    file_name,
    filter_by_glob,
    read_files,
    find_skipped_files,
)
from tests.brute_force import group_by_key, parse_csv
from tests.building import build_csv_bytes, write_files
from tests.comparing import assert_same_rows


@pytest.fixture
def split_files_at(spark, monkeypatch):
    """Force tiny input splits for the CSV files only; splitting the derived tables too would be slow."""
    materialize = csv_scan.materialize_measured

    def materialize_in_splits(split_bytes, *args):
        with scoped_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            return materialize(*args)

    return lambda split_bytes: monkeypatch.setattr(
        csv_scan, "materialize_measured", partial(materialize_in_splits, split_bytes)
    )


def assert_matches_reference_parser(spark, tmp_path, contents):
    root = write_files(tmp_path, contents)
    rows_df, files_df = scan_files(
        spark, root, also=find_skipped_files(read_files(spark, root))
    )
    expected = {name: parse_csv(content) for name, content in contents.items()}
    statuses = {
        name: reason or "ok"
        for name, reason in files_df.select(file_name(), "reason").collect()
    }
    assert statuses == {name: status for name, (status, _) in expected.items()}
    records_by_file = group_by_key(
        rows_df.orderBy("split", "line").select(file_name(), "cells").collect()
    )
    assert records_by_file == {
        name: records[1:]
        for name, (_, records) in expected.items()
        if records and records[1:]
    }


def test_scan_matches_reference_parser_on_all_short_files(spark, tmp_path):
    bodies = [
        "".join(chars).encode()
        for length in range(6)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    contents = [header + body for header in (b"", b"X\n", b"X,Y\n") for body in bodies]
    with scoped_settings(spark, {"spark.sql.files.openCostInBytes": "1000"}):
        assert_matches_reference_parser(
            spark,
            tmp_path,
            {
                f"{'_' * (n % 7 == 0)}{n}.csv": content
                for n, content in enumerate(contents)
            },
        )


def test_quoted_fields_can_span_multiple_splits(
    spark, tmp_path, many_ranges, split_files_at
):
    rng = random.Random(0)

    def generate_records():
        return [
            [
                "".join(rng.choices(['"', ",", "\n", "\r\n", "表", "a"], k=length))
                for length in (3, 30)
            ]
            for _ in range(6)
        ]

    contents = {
        f"{index}.csv": build_csv_bytes("X,Y", generate_records(), "\r\n")
        for index in range(3)
    }
    contents |= {
        "open.csv": contents["0.csv"] + b'1,"2\n3,4\n' * 9,
        "invalid.csv": b'X\n"a\n\x82 \nb"\n',
    }
    split_files_at(24)
    assert_matches_reference_parser(spark, tmp_path, contents)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multi_line", [False, True])
def test_reads_all_columns_as_strings(spark, tmp_path, line_end, multi_line):
    records = [
        ("001", "髙橋①"),
        ("1", "表ソ～\\"),
        (" 1 ", 'a,"b"'),
        (None, ""),
        ("#2", None),
    ]
    records += [("3", "two\nlines")] if multi_line else []
    root = write_files(
        tmp_path, {"a.csv": build_csv_bytes("ID,名前", records, line_end)}
    )
    df = scan_csv(spark, f"{root}/a.csv")
    assert df.columns == ["ID", "名前"]
    assert_same_rows(df, records)


@pytest.mark.parametrize(
    "content",
    [b"A,B\n1,2\n3\n", b"A,B\n1,2,3\n", b"A,B\n1,\x82 \n", b'A,B\n1,"2\n3,4\n'],
)
def test_malformed_record_raises_regardless_of_selected_columns(
    spark, tmp_path, content
):
    with pytest.raises(InputError):
        scan_csv(spark, write_files(tmp_path, {"a.csv": content})).select("A").collect()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    with pytest.raises(InputError):
        scan_csv(
            spark,
            write_files(
                tmp_path / "x", {"a.csv": b"A,B\n1,2\n", "b.csv": b"B,A\n1,2\n"}
            ),
        ).collect()
    with pytest.raises(InputError):
        scan_csv(
            spark,
            write_files(
                tmp_path / "y", {"a.csv": b"A,A,B\n1,2,3\n", "b.csv": b"B,A,A\n1,2,3\n"}
            ),
        )


def test_suffixes_duplicate_column_names_and_infers_types(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "a.csv": b"ID,T,T,DATE\n1,A,0.5,2024-01-01\n",
            "b.csv": b"ID,T,T,DATE\n2,B,1,\n",
        },
    )
    df = scan_csv(spark, root, encoding="utf-8", infer=True)
    assert df.dtypes == [
        ("ID", "bigint"),
        ("T", "string"),
        ("T.1", "double"),
        ("DATE", "string"),
    ]
    assert_same_rows(df, [(1, "A", 0.5, "2024-01-01"), (2, "B", 1.0, None)])


def test_preserves_row_order_across_splits(spark, tmp_path, many_ranges):
    records = [(index,) for index in range(4000)]
    root = write_files(
        tmp_path,
        {
            "a.csv": build_csv_bytes("N", records[:2000]),
            "b.csv": build_csv_bytes("N", records[2000:]),
        },
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = scan_csv(spark, root, order_column="row_no")
        assert_same_rows(df, [(str(index), index) for index in range(4000)])


def test_file_with_embedded_quotes_and_newlines_is_splittable(
    spark, tmp_path, split_files_at
):
    records = [*((str(index), '表"a,b"') for index in range(1000)), ("last", "表\r\nb")]
    root = write_files(
        tmp_path, {"a.csv": build_csv_bytes("N,M", records) + b'1,5" pipe\n'}
    )
    split_files_at(1000)
    rows = scan_files(spark, root).rows.collect()
    assert len({row.split for row in rows}) > 10
    assert_same_rows([row.cells for row in rows], [*records, ("1", '5" pipe')])
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_file_names_are_url_decoded_and_include_header_only_files(spark, tmp_path):
    root = write_files(
        tmp_path, {"a 再送+%.csv": b"A\n1\n", "b.csv": b"A\n", "c.bak": b"A\n2\n"}
    )
    assert_same_rows(
        scan_csv(spark, f"{root}/*.csv", file_column="file"), [("1", "a 再送+%.csv")]
    )
    assert_same_rows(
        filter_by_glob(read_files(spark, root), "*.csv").select(file_name()),
        [("a 再送+%.csv",), ("b.csv",)],
    )


def test_empty_file_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(InputError, match="a.csv: empty"):
        scan_csv(spark, write_files(tmp_path, {"a.csv": b"\n"}))

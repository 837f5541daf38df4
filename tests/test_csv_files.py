"""Tests for reading many small CSV files. The malformed files here are synthetic test data."""

import itertools

import pytest

from siteatlas import InputError
from siteatlas.sources.csv_files import (
    audit_csv_files,
    infer_file_schemas,
    read_csv_files,
)
from siteatlas.sources.files import filter_by_folder_glob, read_files
from tests.brute_force import parse_csv
from tests.building import build_csv_bytes, create_input_df, write_files
from tests.comparing import assert_same_rows


def files(spark, **contents):
    return create_input_df(spark, "csv_files", contents.items())


@pytest.fixture(scope="module")
def short_texts():
    return [
        "".join(chars).encode()
        for length in range(6)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]


def test_audit_matches_reference_parser_on_all_short_files(spark, short_texts):
    expected = []
    for index, content in enumerate(short_texts):
        status, records = parse_csv(content)
        header = records and "|".join(name or "" for name in records[0])
        expected.append(
            (str(index), len(content), status, header, records and len(records) - 1)
        )
    contents = {str(index): content for index, content in enumerate(short_texts)}
    assert_same_rows(audit_csv_files(files(spark, **contents)), expected)


def test_fields_match_reference_parser_on_all_short_bodies(spark, short_texts):
    contents = {
        repr(header + body): header + body
        for header in (b"X\n", b"X,Y\n")
        for body in short_texts
    }
    expected = [
        (path, record_no, *(record + [None])[:2])
        for path, content in contents.items()
        for record_no, record in enumerate((parse_csv(content)[1] or [])[1:], 1)
    ]
    assert_same_rows(
        read_csv_files(files(spark, **contents), ["X"], optional=["Y"]).rows, expected
    )


def test_preserves_vendor_characters_and_leading_zeros(spark):
    record = ("001", " 髙橋①表ソ～ｿｳﾁ\\")
    result = read_csv_files(
        files(spark, a=build_csv_bytes("ID,名前", [record])), ["ID", "名前"]
    )
    assert_same_rows(result.rows, [("a", 1, *record)])


def test_long_file_does_not_overflow_stack(spark):
    records = [(str(index), "a,b") for index in range(50_000)] + [
        ("last", '"' * 200_000)
    ]
    df = read_csv_files(
        files(spark, a=build_csv_bytes("ID,MEMO", records)), ["ID", "MEMO"]
    ).rows
    assert [tuple(row[2:]) for row in df.orderBy("record_no").collect()] == records


def test_reports_rejection_reason_per_file(spark):
    files_df = files(
        spark,
        good=b"A,B\n",
        swapped=b"B,A\n1,2",
        short=b"A\n1",
        ragged=b"A,B\n1",
        bad=b"\x82 ",
        none=b"\n",
    )
    result = read_csv_files(files_df, ["A", "B"], exact=True)
    assert dict(result.files.collect()) == {
        "good": None,
        "swapped": "other_header: B, A",
        "short": "missing_columns: B",
        "ragged": "malformed",
        "bad": "bad_encoding",
        "none": "empty",
    }
    assert_same_rows(
        read_csv_files(files_df, ["A", "B"]).rows, [("swapped", 1, "2", "1")]
    )
    with pytest.raises(InputError):
        result.require_all_accepted()


def test_accepts_utf8_byte_order_mark(spark):
    result = read_csv_files(
        files(spark, a="ID\n😀\ufffd".encode("utf-8-sig"), b=b"ID\n\xff"),
        ["ID"],
        encoding="utf-8",
    )
    assert_same_rows(result.rows, [("a", 1, "😀\ufffd")])
    assert_same_rows(result.rejected, [("b", "bad_encoding")])


def test_read_leaves_legacy_coding_error_action_disabled(spark):
    read_csv_files(files(spark, a=b"ID\n1"), ["ID"]).rows.collect()
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_infers_schema_per_file(spark):
    schemas_df = infer_file_schemas(
        files(
            spark,
            a=b'N,N,N,T,E\n 07 ,1,1.5,1,\n-2,,2,x,""\n',
            bare=b"N\n",
            bad=b"N\n1,2",
        )
    )
    expected = [
        ("a", 1, "N", "bigint", 0),
        ("a", 2, "N.1", "double", 1),
        ("a", 3, "N.2", "double", 0),
        ("a", 4, "T", "string", 0),
        ("a", 5, "E", "double", 2),
        ("bare", 1, "N", "string", 0),
    ]
    assert_same_rows(schemas_df, expected)


def test_filters_files_by_folder_glob(spark, tmp_path):
    paths = [
        "f/in/a 再送+%_x.csv",
        "f/in/old/b_x.csv",
        "f/in/C_X.CSV",
        "f/in/d_x.csv.bak",
        "in/e_x.csv",
    ]
    root = write_files(tmp_path / "a root (1)", {path: b"ID\n" for path in paths})
    assert_same_rows(
        filter_by_folder_glob(read_files(spark, root), "in/*_x.csv").select(
            "file_path"
        ),
        [(paths[0],)],
    )

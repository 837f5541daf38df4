"""Tests for the Excel workbook reader. The corrupt files are synthetic test data."""

import pytest

from siteatlas import InputError
from siteatlas.jobs.loading import load_id_workbooks
from siteatlas.plans.files import read_excel
from siteatlas.sources.workbooks import read_workbooks, scan_workbooks
from siteatlas.storage import versions
from tests.brute_force import parse_workbook_id_rows
from tests.building import (
    build_id_workbook,
    build_sheet_rows_xml,
    read_parquet_rows,
    create_input_df,
    build_workbook_bytes,
    write_files,
    write_tables,
)
from tests.comparing import assert_same_rows


def create_workbooks_df(spark, **contents):
    return create_input_df(spark, "workbook_files", contents.items())


def test_all_cell_types_map_to_correct_columns(spark, tmp_path):
    shared_strings_xml = (
        "<si><t>ID</t></si><si><t>MEMO</t></si><si><t/></si>"
        "<si><r><t>髙</t></r><r><rPr><b/></rPr><t> 台 </t></r><rPh><t>タカダイ</t></rPh></si>"
    )
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="6"><c r="B6" t="s"><v>1</v></c><c r="AA6" t="s"><v>0</v></c><c r="AB6" t="s"><v>0</v></c></row>
        <row r="7"><c r="AA7" s="3"><v>17.0</v></c><c r="AB7"><v>99</v></c></row>
        <row r="8"><c r="B8"/><c r="AA8" t="s"><v>2</v></c></row>
        <row r="10"><c r="B10" t="s"><v>3</v></c><c r="AA10" t="inlineStr"><is><t>0017</t></is></c></row>
        <row><c><v>1</v></c><c t="str"><f>A1</f><v>a&amp;b</v></c></row>
        <row r="12"><c r="C12"><v>0</v></c></row>"""
    content = build_workbook_bytes(
        {"Sample": build_sheet_rows_xml([("ID",), ("old",)]), "sample": rows_xml},
        shared_strings_xml,
    )
    expected = [
        ("a", 7, "17.0", None),
        ("a", 10, "0017", "髙 台 "),
        ("a", 11, None, "a&b"),
        ("a", 12, None, None),
    ]
    assert_same_rows(
        read_excel(spark, write_tables(tmp_path, workbook_files=[("a", content)])),
        expected,
    )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_read_excel_matches_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = read_parquet_rows(data_dir, "workbook_files")
    expected = [
        (path, *row)
        for path, content in files
        for row in parse_workbook_id_rows(content)
    ]
    assert_same_rows(read_excel(spark, data_dir), expected)


def test_out_of_range_row_number_rejects_only_affected_workbook(spark):
    corrupt_workbook = build_workbook_bytes(
        {
            "sample": build_sheet_rows_xml([("ID",)])
            + build_sheet_rows_xml([("1",)], first_row=2**31)
        }
    )
    result = read_workbooks(
        create_workbooks_df(spark, a=corrupt_workbook, b=build_id_workbook(["2"])),
        ["ID"],
    )
    assert_same_rows(result.rows, [("b", 1, 7, "2")])
    assert_same_rows(
        result.rejected, [("a", "unreadable: impossible row number 2147483648")]
    )


def test_sheet_and_skip_rows_are_configurable(spark):
    sheets = {
        name: build_sheet_rows_xml([("K",), (name,)], first_row=2)
        for name in ("first", "second")
    }
    files_df = create_workbooks_df(spark, a=build_workbook_bytes(sheets))
    assert_same_rows(
        read_workbooks(files_df, ["K"], sheet="second", skip_rows=1).rows,
        [("a", 1, 3, "second")],
    )
    assert_same_rows(
        read_workbooks(files_df, ["K"], sheet=None, skip_rows=1).rows,
        [("a", 1, 3, "first")],
    )


def test_scan_workbooks_infers_columns_from_first_file(spark, tmp_path):
    rows_by_file = {
        "a.xlsx": [("名前", None, "a.b"), ("x", "stray", "1")],
        "b.xlsx": [("a.b", "名前"), ("2", "y")],
    }
    root = write_files(
        tmp_path,
        {
            name: build_workbook_bytes({"sample": build_sheet_rows_xml(rows)})
            for name, rows in rows_by_file.items()
        },
    )
    df = scan_workbooks(spark, f"{root}/*.xlsx").drop(
        "file_path", "record_no", "sheet_row"
    )
    assert df.columns == ["名前", "a.b"]
    assert_same_rows(df, [("x", "1"), ("y", "2")])
    with pytest.raises(InputError, match="missing_sheet"):
        scan_workbooks(spark, root, sheet="other")


def test_invalid_workbooks_are_reported_or_raise_in_strict_mode(spark, output):
    files_df = create_workbooks_df(
        spark,
        good=build_id_workbook(["1"]),
        cut=build_id_workbook(["1"])[:300],
        torn=build_workbook_bytes(
            {"sample": build_sheet_rows_xml([("ID",), ("1",)]) + "<row>"}
        ),
        other=build_workbook_bytes({"other": ""}),
        shifted=build_workbook_bytes(
            {"sample": build_sheet_rows_xml([("ID",), ("1",)], first_row=5)}
        ),
    )
    with pytest.raises(InputError):
        load_id_workbooks(files_df, output, strict=True)
    assert versions.get_latest_version(spark, output) is None

    assert_same_rows(load_id_workbooks(files_df, output), [("good", 7, "1", "memo 0")])
    rejected = spark.read.parquet(
        f"{versions.current_folder(spark, output)}/rejected"
    ).collect()
    reasons = {path: reason.partition(":")[0] for path, reason in rejected}
    assert reasons == {
        "cut": "unreadable",
        "torn": "unreadable",
        "other": "missing_sheet",
        "shifted": "missing_columns",
    }

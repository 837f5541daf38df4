"""Test queries on small synthetic datasets against hand-calculated results."""

import datetime

import pytest

from siteatlas.plans.catalog import named_queries
from tests.building import write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def january_date(day):
    return datetime.date(2026, 1, day)


def make_reading_row(day, site_id="a", value1=None, value2=None, lat=None, lon=None):
    return (f"2026/1/{day}", site_id, value1, value2, lat, lon)


def make_relation_row(
    row_no, source="a", target="b", rel_type="A->B", strength="1", source_lat="35"
):
    return (
        row_no,
        source,
        "A",
        source_lat,
        "139",
        target,
        "B",
        "36",
        "140",
        rel_type,
        strength,
    )


def make_id_rows(*site_ids):
    return [(row_no, site_id, None) for row_no, site_id in enumerate(site_ids)]


def test_snapshot_changes(query):
    files = {
        "f1": ["1", "1", "2"],
        "f2": [],
        "f3": ["1", "2", "2", "3"],
        "f4": ["3", "2", "1", "2"],
    }
    rows = [
        (name, *make_reading_row(5, value1=value))
        for name, values in files.items()
        for value in values
    ]
    rows += [
        ("f2", *make_reading_row(6, value1="9")),
        ("f4", *make_reading_row("06", value1="9.0")),
    ]
    assert_same_rows(
        query(
            "snapshot_changes",
            snapshot_rows=[(row_no, *row) for row_no, row in enumerate(rows)],
        ),
        [
            ("a", january_date(5), "f3", "f1", 2, 1),
            ("a", january_date(6), "f4", "f2", 1, 1),
        ],
    )


def test_location_history(query):
    latitudes = [
        (1, "35"),
        (3, "35.0"),
        (3, "36"),
        (4, "0"),
        (5, "36"),
        (5, "36"),
        (5, "35"),
        (9, "35"),
    ]
    rows = [make_reading_row(day, lat=lat, lon="0") for day, lat in latitudes]
    assert_same_rows(
        query("location_history", measurements=rows).drop("site_id", "lon"),
        [
            (january_date(1), january_date(5), 35.0, 2),
            (january_date(5), january_date(9), 36.0, 1),
            (january_date(9), None, 35.0, 1),
        ],
    )


def test_reporting_gaps(query):
    rows = [
        make_reading_row(1, None),
        make_reading_row(3),
        make_reading_row(3),
        make_reading_row(4),
        make_reading_row(7),
        make_reading_row(8, "unlisted"),
        make_reading_row(32),
    ]
    gaps = [("a", 1, 2, 2), ("a", 5, 6, 2), ("a", 8, 8, 1), ("silent", 1, 8, 8)]
    assert_same_rows(
        query(
            "reporting_gaps",
            id_list=make_id_rows("a", "a", "silent", None),
            measurements=rows,
        ),
        [
            (site_id, january_date(start), january_date(end), n_days)
            for site_id, start, end, n_days in gaps
        ],
    )


def test_monthly_entity_report(query):
    values = [
        ("2025/12/1", "1"),
        ("2025/12/31", "3"),
        ("2026/1/2", "5"),
        ("2026/1/3", "N/A"),
        ("2026/3/1", "7"),
    ]
    rows = [(date, "a", value, None, None, None) for date, value in values]
    assert_same_rows(
        query(
            "monthly_entity_report", id_list=make_id_rows("a"), measurements=rows
        ).drop("site_id", "value2"),
        [
            (datetime.date(2025, 12, 1), 2, 2.0, None),
            (january_date(1), 2, 5.0, 2.5),
            (datetime.date(2026, 3, 1), 1, 7.0, None),
        ],
    )


def test_relation_validation(query):
    sites = [(1, "a", "1", "1"), (2, "a", "35.0", "139"), (3, "b", "36", "140")]
    violations_by_row = {
        make_relation_row(1): [],
        make_relation_row(2): ["repeated"],
        make_relation_row(3, source=None): ["missing_id"],
        make_relation_row(4, target="c", rel_type="a->b"): ["unknown_site", "bad_type"],
        make_relation_row(5, source_lat="34"): ["position_mismatch"],
        make_relation_row(7, source_lat="99", strength="-1"): [
            "bad_position",
            "bad_strength",
            "repeated",
        ],
        make_relation_row(6, source_lat="99", strength="-1"): [
            "bad_position",
            "bad_strength",
        ],
    }
    expected = [
        (row[0], rule) for row, rules in violations_by_row.items() for rule in rules
    ]
    assert_same_rows(
        query(
            "relation_validation", relations=list(violations_by_row), site_info=sites
        ),
        expected,
    )


def test_stuck_readings(query):
    values = [
        (1, "2"),
        (2, "5"),
        (3, "5.0"),
        (4, None),
        (6, "5"),
        (7, "5"),
        (8, "5"),
        (8, "6"),
        (9, "5"),
        (10, "5"),
    ]
    result_df = query(
        "stuck_readings",
        measurements=[make_reading_row(day, value1=value) for day, value in values],
    )
    assert_same_rows(result_df, [("a", 5.0, january_date(2), january_date(7), 4)])


def test_finds_sites_with_invalid_locations(query):
    sites = [
        (1, "fine", "35", "139"),
        (2, "turned", "139", "35"),
        (3, "zero", "0", "0"),
        (4, "zero", "36", "140"),
    ]
    sites += [(5, "blank", None, "139"), (6, "fine", None, None)]
    assert_same_rows(
        query("unplaced_sites", site_info=sites).drop("row_no", "lat", "lon"),
        [
            ("turned", "swapped", "35", "139"),
            ("zero", "zero", "36", "140"),
            ("blank", "missing", None, None),
        ],
    )


def test_related_site_correlation(query):
    series = {
        "a": ["1", "2", "3"],
        "b": ["1e308", "-1e308", "0"],
        "stuck": ["0.1", "0.1", "0.1"],
        "once": ["4"],
    }
    rows = [
        make_reading_row(day, site_id, value)
        for site_id, values in series.items()
        for day, value in enumerate(values, 1)
    ]
    rows += [make_reading_row(1, "stuck", "0.1")] * 2 + [
        make_reading_row(2, "a", "0"),
        make_reading_row(2, "a", "4"),
        make_reading_row(9, "stuck", "7"),
    ]
    pairs = [
        ("b", "a"),
        ("a", "b"),
        ("a", "stuck"),
        ("once", "a"),
        ("a", "silent"),
        ("a", "a"),
        (None, "a"),
    ]
    relations = [make_relation_row(row_no, *pair) for row_no, pair in enumerate(pairs)]
    assert_same_rows(
        query("related_site_correlation", relations=relations, measurements=rows),
        [
            ("a", "b", 3, -0.5),
            ("a", "stuck", 3, None),
            ("a", "once", 1, None),
            ("a", "silent", 0, None),
        ],
    )


@pytest.mark.parametrize(
    "name", ["group_mean", "entity_report", "stream_entity_report"]
)
def test_means_do_not_overflow_or_underflow(query, name):
    rows = [make_reading_row(day, value1="1e308", value2="5e-324") for day in (1, 2)]
    result_df = query(name, id_list=make_id_rows("a"), measurements=rows)
    assert result_df.select("value1", "value2").collect() == [(1e308, 5e-324)]


def test_weight_scaling_does_not_overflow(query):
    relations = [
        make_relation_row(row_no, strength=strength)
        for row_no, strength in enumerate(["-1e308", "0", "1e308"])
    ]
    assert_same_rows(
        query("relation_lines", relations=relations).select("weight"),
        [(1.0,), (6.0,), (11.0,)],
    )

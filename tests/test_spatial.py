import itertools
import math
import random
from fractions import Fraction

import pytest

from siteatlas.operators import joins
from siteatlas.operators.spatial import grid
from siteatlas.operators.spatial.density import density_clusters
from siteatlas.operators.spatial.nearest import nearest_neighbours
from siteatlas.operators.spatial.segments import (
    ENDS,
    BoundingBox,
    bundle_segments,
    clip_to_box,
    explode_crossed_cells,
)
from siteatlas.plans.maps import bundle_relation_lines, line_tiles
from siteatlas.plans.proximity import site_density_clusters
from tests.brute_force import (
    haversine_distance,
    load_site_coordinates,
    parse_coordinates,
)
from tests.building import read_parquet_rows
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def scattered():
    """Generate skewed point clusters (one on the antimeridian, one near the pole), plus duplicates and outliers."""
    rng = random.Random(5)
    clusters = [
        (35, 139, 0.00001, 60),
        (35, 139, 0.012, 200),
        (10, 180, 0.008, 80),
        (84.9, 20, 0.02, 60),
        (0, 0, 30, 15),
    ]
    points = [
        (
            max(-85, min(85, rng.gauss(lat, stddev))),
            (rng.gauss(lon, stddev) + 180) % 360 - 180,
        )
        for lat, lon, stddev, size in clusters
        for _ in range(size)
    ]
    points += [(35.02, 139.0)] * 40 + [(10.0, 180.0), (-85.0, -180.0)]
    rng.shuffle(points)
    return {str(index): point for index, point in enumerate(points)}


def create_points_df(spark, points):
    return spark.createDataFrame(
        [(point_id, *point) for point_id, point in points.items()],
        "id string, lat double, lon double",
    )


def reference_nearest_neighbours(points, k):
    for point_id, point in points.items():
        candidates = sorted(
            (haversine_distance(point, other_point), other_id)
            for other_id, other_point in points.items()
            if other_id != point_id
        )
        yield from (
            (point_id, rank, other_id, distance_m)
            for rank, (distance_m, other_id) in enumerate(candidates[:k], 1)
        )


def reference_dbscan(points, radius, min_neighbours):
    neighbours = {
        a: {
            b
            for b in points
            if a != b and haversine_distance(points[a], points[b]) <= radius
        }
        for a in points
    }
    core_ids = {
        point_id for point_id in points if len(neighbours[point_id]) >= min_neighbours
    }
    clusters = {}
    for seed_id in sorted(core_ids):
        stack = [seed_id]
        while stack:
            point_id = stack.pop()
            if point_id not in clusters:
                clusters[point_id] = seed_id
                stack += neighbours[point_id] & core_ids
    for point_id in points:
        reachable = [
            clusters[core_id]
            for core_id in (neighbours[point_id] | {point_id}) & core_ids
        ]
        yield point_id, (
            "core" if point_id in core_ids else "border" if reachable else "noise"
        ), min(reachable, default=None)


def reference_segment_cells(*endpoints):
    """Return the cells a segment crosses, sampling at and between grid crossings with exact arithmetic."""
    x1, y1, x2, y2 = map(Fraction, endpoints)
    t_values = {Fraction(0), Fraction(1)}
    for start, end in ((x1, x2), (y1, y2)):
        grid_lines = range(math.ceil(min(start, end)), math.floor(max(start, end)) + 1)
        t_values |= {
            (line - start) / (end - start) for line in grid_lines if start != end
        }
    t_values |= {(a + b) / 2 for a, b in itertools.pairwise(sorted(t_values))}
    return {
        (math.floor(x1 + t * (x2 - x1)), math.floor(y1 + t * (y2 - y1)))
        for t in t_values
    }


@pytest.mark.parametrize("radius", [700, 3_000_000])
def test_distance_joins_return_pairs_within_radius(
    spark, scattered, monkeypatch, radius
):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 16)
    points_df = create_points_df(spark, scattered)
    pairs = (
        grid.distance_join(points_df, points_df, radius)
        .select("id", "id_right")
        .collect()
    )
    expected = [
        (a, b)
        for a, b in itertools.product(scattered, repeat=2)
        if haversine_distance(scattered[a], scattered[b]) <= radius
    ]
    assert sorted(map(tuple, pairs)) == sorted(expected)
    unique_pairs_df = grid.distance_self_join(points_df, radius).select(
        "id", "id_right"
    )
    assert_same_rows(
        unique_pairs_df, [pair for pair in pairs if pair.id < pair.id_right]
    )


def test_nearest_neighbours(spark, scattered, many_ranges):
    points_df = create_points_df(spark, scattered)
    assert_same_rows(
        nearest_neighbours(points_df, points_df.select("id"), 3),
        reference_nearest_neighbours(scattered, 3),
    )


def test_nearest_neighbours_with_antipodal_points_and_fewer_than_k_candidates(spark):
    points = {"a": (30.0, 10.0), "b": (-30.0, -170.0), "c": (-31.0, 100.0)}
    points_df = create_points_df(spark, points)
    assert_same_rows(
        nearest_neighbours(points_df, points_df.select("id"), 3),
        reference_nearest_neighbours(points, 3),
    )


@pytest.mark.parametrize("radius", [250, 500])
def test_density_clusters(spark, scattered, radius):
    expected = list(reference_dbscan(scattered, radius, 3))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        density_clusters(create_points_df(spark, scattered), radius, 3), expected
    )


@pytest.mark.parametrize("with_bridge", [False, True])
def test_density_clusters_compare_cells_when_boundary_points_are_out_of_range(
    spark, with_bridge
):
    offsets_m = [
        (10, 345),
        (12, 340),
        (14, 335),
        (16, 330),
        (345, 760),
        (343, 765),
        (341, 770),
        (339, 775),
    ]
    offsets_m += [(340, 320 if with_bridge else 20), (12, 1050)]
    points = {
        f"s{index}": (north / 111_195, east / 111_195 - 180)
        for index, (north, east) in enumerate(offsets_m)
    }
    expected = list(reference_dbscan(points, 500, 3))
    assert len({cluster for *_, cluster in expected}) == (1 if with_bridge else 2)
    assert_same_rows(
        density_clusters(create_points_df(spark, points), 500, 3), expected
    )


def test_site_density_clusters(spark, odd_dir):
    assert_same_rows(
        site_density_clusters(spark, odd_dir),
        reference_dbscan(load_site_coordinates(odd_dir), 500, 3),
    )


def test_crossed_cells_through_corners_and_along_edges(spark):
    segments = list(itertools.product([0.0, 0.5, 1.0, 2.0, 4.0], repeat=4))
    df = spark.createDataFrame(
        [(index, *endpoints) for index, endpoints in enumerate(segments)], ["n", *ENDS]
    )
    expected = {
        (index, min(x, 3), y)
        for index, endpoints in enumerate(segments)
        for x, y in reference_segment_cells(*endpoints)
    }
    assert_same_rows(explode_crossed_cells(df, 4), expected)


def test_relation_line_tiles_match_reference(spark, data_dir):
    def to_tile_coords(lat, lon):
        return (lon + 180) / 360 * 1024, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) / 2 * 1024

    expected = set()
    for row in read_parquet_rows(data_dir, "relations"):
        source, target = parse_coordinates(*row[3:5]), parse_coordinates(*row[7:9])
        if source and target:
            expected |= {
                (row[0], min(x, 1023), y)
                for x, y in reference_segment_cells(
                    *to_tile_coords(*source), *to_tile_coords(*target)
                )
            }
    assert_same_rows(line_tiles(spark, data_dir), expected)


def test_clipping_preserves_direction_and_includes_boundary(spark):
    cases = {
        (3.0, 1.0, -1.0, 1.0): (2.0, 1.0, 0.0, 1.0),
        (1.0, 1.0, 1.0, 1.0): (1.0, 1.0, 1.0, 1.0),
        (1.0, 3.0, 3.0, 1.0): (2.0, 2.0, 2.0, 2.0),
        (0.0, -1.0, 0.0, 1.0): (0.0, 0.0, 0.0, 1.0),
        (1.5, 3.0, 3.0, 1.5): None,
        (3.0, 3.0, 3.0, 3.0): None,
    }
    clipped_df = clip_to_box(
        spark.createDataFrame(list(cases), ENDS), BoundingBox(0, 0, 2, 2)
    )
    assert_same_rows(clipped_df, filter(None, cases.values()))


def test_similar_segments_are_bundled_regardless_of_direction(spark):
    segments = [
        (1, 1.0, 1.0, 11.0, 1.0),
        (2, 11.0, 3.0, 1.0, 3.0),
        (3, 1.0, 1.0, 1.0, 11.0),
        (4, 5.0, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(
        bundle_segments(spark.createDataFrame(segments, ["n", *ENDS]), "n").drop(*ENDS),
        [
            (1, 1, 2, 3.0, 2.0, 9.0, 2.0),
            (2, 1, 2, 9.0, 2.0, 3.0, 2.0),
            (3, 3, 1, 1.0, 3.0, 1.0, 9.0),
            (4, 4, 1, 5.0, 5.0, 5.0, 5.0),
        ],
    )


def test_bundling_reduces_drawn_length_with_bounded_detours(spark, larger_dir):
    rows = bundle_relation_lines(spark, larger_dir).collect()
    paths = {row.row_no: list(zip(row[4::2], row[5::2])) for row in rows}
    endpoints = {
        row[0]: (parse_coordinates(*row[3:5]), parse_coordinates(*row[7:9]))
        for row in read_parquet_rows(larger_dir, "relations")
    }
    assert {key: (path[0][::-1], path[-1][::-1]) for key, path in paths.items()} == {
        key: pair for key, pair in endpoints.items() if all(pair)
    }

    def sum_distinct_segment_lengths(segments):
        return sum(
            math.dist(*segment)
            for segment in {tuple(sorted(segment)) for segment in segments}
        )

    straight = [(path[0], path[-1]) for path in paths.values()]
    bundled = [
        segment for path in paths.values() for segment in itertools.pairwise(path)
    ]
    assert sum_distinct_segment_lengths(bundled) < 0.7 * sum_distinct_segment_lengths(
        straight
    )
    assert sum(itertools.starmap(math.dist, bundled)) < 1.2 * sum(
        itertools.starmap(math.dist, straight)
    )

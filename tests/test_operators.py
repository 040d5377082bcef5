"""Tests for skew-handling operators and sky coordinate transforms."""

import numpy as np
import pandas as pd
import pytest

from redloom.functions.densities import grid_interval_index
from redloom.functions.expressions import double_array
from redloom.operators import joins, ordering, stacking
from redloom.operators.dust import PolarMap, open_dust_map
from redloom.operators.sky import (
    add_galactic_coordinates,
    add_healpix_index,
    add_polar_image_coordinates,
)
from redloom.plans import catalogs, catalogs_sql, pool, pool_sql
from tests.comparing import run_duckdb_query


@pytest.fixture
def skewed(spark, as_if_huge, monkeypatch):
    """Return data with one hot key as a Spark DataFrame and as a pandas DataFrame sorted by key and number."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    rng = np.random.default_rng(3)
    pandas_df = pd.DataFrame(
        {
            "key": rng.choice(["hot", "b", "c", "d"], 600, p=[0.9, 0.06, 0.035, 0.005]),
            "number": rng.choice(np.arange(-900, 900), 600, replace=False),
            "amount": rng.integers(-5, 6, 600),
        }
    )
    return spark.createDataFrame(pandas_df), pandas_df.sort_values(
        ["key", "number"], ignore_index=True
    )


def in_order(df):
    return df.toPandas().sort_values(["key", "number"], ignore_index=True)


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("by_range", [False, True])
def test_running_total_lead_and_forward_fill_span_blocks(skewed, by_range, split):
    df, expected = skewed
    if by_range:
        ordered = ordering.OrderedRows.by_range(df, ["key"], ["number"], split)
    else:
        ordered = ordering.OrderedRows.by_number(df, ["key"], "number", split)
    ordered = ordered.running_total("amount", "so_far", total="in_all").next_value(
        "following"
    )
    actual = in_order(
        ordered.carry_forward("if(number % 50 = 0, number, NULL)", "last_mark").rows
    )

    groups = expected.groupby("key")
    assert actual.so_far.equals(groups.amount.cumsum()) and actual.in_all.equals(
        groups.amount.transform("sum")
    )
    assert actual.following.equals(groups.number.shift(-1))
    assert actual.last_mark.equals(
        expected.number.where(expected.number % 50 == 0).groupby(expected.key).ffill()
    )
    assert (
        not split
        or actual.groupby(["key", ordering.BLOCK]).size().max() < len(expected) / 4
    )


@pytest.mark.parametrize("split", [True, False])
def test_max_running_total_and_exact_median_match_pandas(skewed, split):
    df, groups = skewed[0], skewed[1].groupby("key")
    peaks_df = ordering.max_running_total(
        df, ["key"], ["number"], "amount", "peak", split
    )
    assert (
        dict(peaks_df.collect())
        == groups.amount.apply(lambda amounts: max(amounts.cumsum().max(), 0)).to_dict()
    )
    for column in ("number", "amount"):
        medians_df = ordering.exact_median(df, ["key"], column, "middle", split)
        assert dict(medians_df.collect()) == groups[column].median().to_dict()


def test_skew_detection_uses_block_size_as_threshold(skewed):
    df, _ = skewed
    assert ordering.has_large_group(df, ["key"]) and not ordering.has_large_group(
        df, ["number"]
    )
    assert ordering.exceeds_block_size(
        df, "number"
    ) and not ordering.exceeds_block_size(df, "amount")
    assert not ordering.exceeds_block_size(df.where("false"), "number")


def test_salted_join_distributes_hot_key_and_matches_left_join(spark, skewed):
    df, _ = skewed
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("b", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], entries=3, entry_bytes=16)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < df.count() / 3


def test_sum_arrays_works_in_bounded_memory_and_rejects_mismatched_grids(
    skewed, monkeypatch
):
    monkeypatch.setattr(stacking, "MAX_OPEN_SUMS", 2)
    df, expected = skewed
    arrays_df = df.selectExpr(
        "pmod(number, 30) AS key", "array(amount, 1) AS pair", "1L AS n"
    )
    sums = expected.groupby(expected.number % 30).amount.agg(["sum", "size"])
    actual = sorted(stacking.sum_arrays(arrays_df, ["key"], "pair", ["n"]).collect())
    assert actual == [
        (key, [total, size], size) for key, total, size in sums.itertuples()
    ]
    with pytest.raises(Exception, match="different grids"):
        stacking.sum_arrays(
            df.selectExpr("sequence(0, amount) AS pair", "1L AS n"), [], "pair", ["n"]
        ).collect()


@pytest.mark.parametrize(
    "grid",
    [np.linspace(0, 3, 301), np.linspace(0, 3, 101), np.geomspace(0.01, 5, 40), [1, 2]],
)
def test_grid_interval_index_matches_numpy_at_bin_edges(spark, grid):
    values = np.concatenate(
        [grid, np.nextafter(grid, -9), np.nextafter(grid, 9), np.round(grid, 2)]
    )
    df = spark.createDataFrame(pd.DataFrame({"z": values})).selectExpr(
        "z", f"{double_array(grid)} AS grid"
    )
    for z, bin_index in df.selectExpr("z", grid_interval_index("grid", "z")).collect():
        assert np.flatnonzero(np.histogram([z], grid)[0]).tolist() == (
            [] if bin_index is None else [bin_index]
        )


@pytest.fixture
def whole_sky(spark):
    rng = np.random.default_rng(4)
    ra = rng.uniform(0, 360, 40_000)
    dec = np.degrees(np.arcsin(rng.uniform(-1, 1, 40_000)))
    return spark.createDataFrame(pd.DataFrame({"coord_ra": ra, "coord_dec": dec}))


def test_galactic_coordinates_match_reference_positions(spark):
    centre = (266.40499, -28.93617)
    andromeda = (10.68471, 41.26875)
    pole = (192.85948, 27.12825)
    actual = add_galactic_coordinates(
        spark.createDataFrame([centre, andromeda, pole], ["coord_ra", "coord_dec"])
    ).collect()
    assert ((actual[0].glon + 180) % 360, actual[0].glat) == pytest.approx(
        (180, 0), abs=1e-3
    )
    assert (actual[1].glon, actual[1].glat, actual[2].glat) == pytest.approx(
        (121.1743, -21.5733, 90), abs=1e-3
    )


def test_healpix_pixels_are_equal_area_and_nested(spark, whole_sky):
    centres = [(45.0 + 90 * k, 2 / 3) for k in range(4)] + [
        (90.0 * k, 0.0) for k in range(4)
    ]
    centres += [(45.0 + 90 * k, -2 / 3) for k in range(4)]
    base_pixels_df = add_healpix_index(
        spark.createDataFrame(centres, ["glon", "sin_glat"]), 1
    )
    assert [row.pixel for row in base_pixels_df.collect()] == list(range(12))
    coarse, fine = (
        add_healpix_index(add_galactic_coordinates(whole_sky), nside)
        .toArrow()["pixel"]
        .to_numpy()
        for nside in (2, 2048)
    )
    assert np.array_equal(fine // 1024**2, coarse)
    assert (
        np.abs(np.bincount(coarse, minlength=48) / (len(coarse) / 48) - 1).max() < 0.15
    )


@pytest.mark.parametrize("size", [2, 17, 33, 40])
def test_interpolation_is_exact_for_linear_map_of_any_size(spark, whole_sky, size):
    cells_df = spark.range(2 * size**2).selectExpr(
        f"id % {size} AS ix",
        f"id div {size} % {size} AS iy",
        f"id div {size**2} * 2 - 1 AS hemisphere",
    )
    ebv_df = PolarMap(
        cells_df.selectExpr("*", "float(ix + 100 * iy + 10000 * hemisphere) AS ebv")
    ).attach(whole_sky)
    projected_df = add_polar_image_coordinates(add_galactic_coordinates(ebv_df), size)
    assert (
        projected_df.where(
            "abs(ebv - (x + 100 * y + 10000 * hemisphere)) < 1e-9"
        ).count()
        == whole_sky.count()
    )


@pytest.mark.parametrize(
    "kind, message",
    [("sfd", "47 cells"), ("planck", "not 47"), ("fog", "Unknown dust map")],
)
def test_rejects_incomplete_or_unknown_dust_map(spark, kind, message):
    with pytest.raises(ValueError, match=message):
        open_dust_map(kind, spark.range(47))


def assert_within_rank_error(quantile_rows, values_by_group, rank_error):
    for group, percentile, count, value in quantile_rows:
        values = np.array(values_by_group[group])
        quantile = percentile / 100
        assert count == len(values) and np.isclose(values, value, rtol=1e-12).any()
        assert (values < value - 1e-9).sum() <= (quantile + rank_error) * count + 1
        assert (values <= value + 1e-9).sum() >= (quantile - rank_error) * count - 1


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approximate_quantiles_are_within_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    mags = run_duckdb_query(
        tables_dir, catalogs_sql.flux_to_magnitude_sql("cmodelflux")
    )
    actual = catalogs.approx_magnitude_quantiles(spark, tables_dir).collect()
    assert len(actual) == 30
    assert_within_rank_error(
        actual, {band: mags[f"mag_{band}"].drop_null() for band in "ugrizy"}, 0.002
    )

    durations = (
        run_duckdb_query(tables_dir, pool_sql.POOL_TASK_INTERVALS)
        .to_pandas()
        .groupby("host")
        .duration_seconds.apply(list)
    )
    actual = pool.approx_task_duration_quantiles(spark, tables_dir).collect()
    assert len(actual) == 3 * len(durations)
    assert_within_rank_error(actual, durations, 0.005)

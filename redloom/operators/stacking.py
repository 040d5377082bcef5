"""Redshift distributions of populations: sums of densities, and histograms of point estimates."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redloom.batches import iter_key_ranges, to_matrix
from redloom.functions.densities import grid_interval_index
from redloom.functions.expressions import (
    with_columns,
    double_array,
    named,
    round_half_even,
    total,
)
from redloom.grid import gaussian_densities
from redloom.operators.densities import USABLE, RedshiftGrids, with_point_estimates
from redloom.operators.ordering import OrderedRows
from redloom.operators.series import series_densities
from redloom.series import SeriesSpec

# A task flushes its partial sums once it holds this many, which bounds memory regardless of the number of groups.
MAX_OPEN_SUMS = 10_000

# Number of salt buckets used to pre-aggregate a group's partial sums, which may come from a million tasks.
LANES = 1024


def sum_arrays(
    rows: DataFrame,
    by: Sequence[str],
    values: str,
    counts: Sequence[str],
    in_lanes: bool = False,
) -> DataFrame:
    """Compute the element-wise sum of an array column and the sums of the count columns for each group.

    Null and empty arrays are ignored; a group with no other arrays has a null sum. Each task pre-aggregates
    its own rows, so only one array per task and group is shuffled, regardless of group size.
    Whole arrays are added at once, so elements that are equal in every array remain equal in the sum.
    ``in_lanes`` adds a salted intermediate aggregation for groups that span most tasks.
    """
    return _merged(
        compute_partial_sums(rows, by, values, counts), by, values, counts, in_lanes
    )


def _merged(
    partials: DataFrame,
    by: Sequence[str],
    values: str,
    counts: Sequence[str],
    in_lanes: bool,
) -> DataFrame:
    if in_lanes or not by:
        partials = compute_partial_sums(
            partials.repartition(*by, F.spark_partition_id() % LANES),
            by,
            values,
            counts,
        )
    shuffled = (
        partials.repartition(*by).sortWithinPartitions(*by)
        if by
        else partials.repartition(1)
    )
    return compute_partial_sums(shuffled, by, values, counts)


def compute_partial_sums(
    rows: DataFrame, by: Sequence[str], values: str, counts: Sequence[str]
) -> DataFrame:
    """Compute ``sum_arrays`` within each partition. A group whose rows are contiguous yields exactly one row."""
    rows = rows.select(*by, values, *counts)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list] = {}

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            records = [
                (*key, array, *count_totals.tolist())
                for key, (array, count_totals) in sums.items()
            ]
            sums.clear()
            return pa.record_batch(
                [list(column) for column in zip(*records)], schema=schema
            )

        for batch in batches:
            lengths = batch[values].value_lengths().fill_null(0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            entries = batch[values].flatten().to_numpy(zero_copy_only=False)
            counters = np.column_stack([batch[name].to_numpy() for name in counts])
            for key, start, end in iter_key_ranges(batch, by):
                if key not in sums and len(sums) >= MAX_OPEN_SUMS:
                    yield flush(batch.schema)
                acc = sums.setdefault(key, [None, 0])
                acc[1] = acc[1] + counters[start:end].sum(axis=0)
                if offsets[end] > offsets[start]:
                    acc[0] = _accumulate_rows(
                        acc[0],
                        entries[offsets[start] : offsets[end]],
                        lengths[start:end],
                        key,
                    )
        if sums:
            yield flush(batch.schema)

    return rows.mapInArrow(sum_partition, rows.schema.toNullable())


def _accumulate_rows(
    subtotal: np.ndarray | None, entries: np.ndarray, lengths: np.ndarray, key: tuple
) -> np.ndarray:
    width = lengths.max() if subtotal is None else len(subtotal)
    if np.any((lengths != width) & (lengths != 0)):
        raise ValueError(f"Cannot add densities on different grids in the group {key}")
    batch_sum = entries.reshape(-1, width).sum(axis=0)
    return batch_sum if subtotal is None else subtotal + batch_sum


def stack(
    densities: DataFrame,
    grids: RedshiftGrids,
    by: Sequence[str],
    in_lanes: bool = False,
) -> DataFrame:
    """Sum each group's usable densities into an unnormalized ``density``.

    ``objects`` counts the usable rows and ``skipped`` the rest. The density is null if a group has no usable rows.
    """
    flagged = with_columns(grids.attach(densities), _usable=USABLE)
    agg_inputs = named(
        density="if(_usable, yvals, array())",
        objects="bigint(_usable)",
        skipped="bigint(NOT _usable)",
    )
    return sum_arrays(
        flagged.select(*by, *agg_inputs),
        by,
        "density",
        ["objects", "skipped"],
        in_lanes,
    )


def compute_partial_summaries(
    results: DataFrame,
    grid: np.ndarray,
    by: Sequence[str],
    series: SeriesSpec | None = None,
) -> DataFrame:
    """Compute partial aggregates of ``stack`` and ``compute_mode_histograms`` in one pass over results on one grid.

    The output is not merged across tasks. The first three columns after ``by`` describe the stack, which includes
    Gaussians evaluated on the grid. ``modes``, ``with_mode`` and ``outside`` describe the histogram. If ``series``
    is given, the results hold its ``coefficients``, and densities are materialized only in the task that sums them.
    """
    points = len(grid)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, start, end in iter_key_ranges(batch, by):
                rows = batch[start:end]
                densities = (
                    series_densities(rows["yvals"], series, grid)
                    if series
                    else rows["yvals"]
                )
                values = _to_density_matrix(densities, points)
                mean, std = to_matrix([rows["gauss_mean"], rows["gauss_std"]]).T
                use_gaussian = (
                    np.asarray(rows["lacks_yvals"])
                    & np.isfinite(mean)
                    & np.isfinite(std)
                    & (std > 0)
                )
                matrices = [
                    values,
                    gaussian_densities(mean[use_gaussian], std[use_gaussian], grid),
                ]
                usable_masks = [
                    np.isfinite(matrix).all(axis=1, keepdims=True)
                    for matrix in matrices
                ]
                density = sum(
                    matrix.sum(axis=0, where=mask)
                    for matrix, mask in zip(matrices, usable_masks)
                )
                n_usable = sum(mask.sum() for mask in usable_masks)
                zmodes = rows["zmode"].drop_null().to_numpy()
                modes = np.histogram(zmodes, grid)[0]
                aggregates = [
                    density,
                    n_usable,
                    len(rows) - n_usable,
                    modes,
                    len(zmodes),
                    len(zmodes) - modes.sum(),
                ]
                yield pa.record_batch(
                    [*rows[:1].select(by).columns, *([value] for value in aggregates)],
                    schema.names,
                )

    agg_ddl = "density array<double>, objects long, skipped long, modes array<long>, with_mode long, outside long"
    schema = StructType([*results.select(*by).schema, *StructType.fromDDL(agg_ddl)])
    source_col = "coefficients" if series else "yvals"
    # Replace null arrays with empty ones: Spark is very slow to convert long runs of null arrays to Arrow.
    input_cols = named(
        yvals=f"coalesce({source_col}, array())", lacks_yvals=f"{source_col} IS NULL"
    )
    return results.select(
        *by, *input_cols, "gauss_mean", "gauss_std", "zmode"
    ).mapInArrow(summarize_partition, schema)


def _to_density_matrix(densities: pa.Array, points: int) -> np.ndarray:
    """Return the densities of length ``points`` as a matrix, copying only if other values must be filtered out."""
    has_valid_length = pc.equal(densities.value_lengths(), points)
    if len(values := densities.flatten()) != has_valid_length.true_count * points:
        values = densities.filter(has_valid_length).flatten()
    return values.to_numpy(zero_copy_only=False).reshape(-1, points)


def merge_by_algorithm(
    file_stacks: DataFrame, runs: DataFrame, grids: RedshiftGrids
) -> DataFrame:
    """Merge per-file stacks into one stack per algorithm and grid, dropping runs that are missing from ``runs``.

    ``grid_no`` numbers each algorithm's grids from 1, ordered by length and then by values.
    """
    non_empty = with_columns(file_stacks.filter("objects > 0"), n_files="1L")
    per_run = sum_arrays(non_empty, ["run_id"], "density", ["n_files", "objects"])
    per_run = with_columns(
        grids.attach(per_run.join(runs.select("run_id", "algorithm"), "run_id")),
        n_runs="1L",
    )
    merged = sum_arrays(
        per_run,
        ["algorithm", "grid_points", "grid_text"],
        "density",
        ["n_runs", "n_files", "objects"],
    )
    merged = with_columns(merged, xvals="from_json(grid_text, 'array<double>')")
    ranked = (
        OrderedRows.by_range(
            merged, ["algorithm"], ["grid_points", "xvals"], split=grids.are_many
        )
        .rank("place")
        .rows
    )
    return ranked.selectExpr(
        "algorithm",
        "int(place) AS grid_no",
        "xvals",
        "n_runs",
        "n_files",
        "objects",
        "density",
    )


def summarize_stacks(
    stacks: DataFrame, grids: RedshiftGrids, decimals: int = 2
) -> DataFrame:
    """Replace each stack's ``density`` with its rounded ``z_mean``, ``peak`` and ``z_peak`` at unit area."""
    with_estimates = with_point_estimates(
        stacks.withColumnRenamed("density", "yvals"), grids
    )
    stat_exprs = {
        "z_mean": "z_mean",
        "peak": "if(area > 0, peak / area, NULL)",
        "z_peak": "if(area > 0, z_peak, NULL)",
    }
    rounded = {
        name: round_half_even(expr, decimals) for name, expr in stat_exprs.items()
    }
    return with_estimates.select(*stacks.drop("density").columns, *named(**rounded))


def sum_partial_stacks(partials: DataFrame, grid: np.ndarray) -> DataFrame:
    """Sum zero or more rows of ``density`` and ``objects`` on one grid into exactly one stack, with its ``xvals``."""
    zero_stack = partials.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(grid)}) AS density, 0L AS objects"
    )
    total_stack = _merged(
        partials.unionByName(zero_stack), [], "density", ["objects"], in_lanes=True
    )
    return with_columns(total_stack, xvals=double_array(grid))


def explode_stacks(stacks: DataFrame) -> DataFrame:
    """Explode stacks with ``xvals`` to long format: one row per ``bin``, with its ``z`` and ``density``."""
    other_cols = [name for name in stacks.columns if name != "density"]
    return with_columns(
        stacks.selectExpr(*other_cols, "posexplode(density) AS (bin, density)"),
        z="xvals[bin]",
    ).drop("xvals")


def compute_mode_histograms(
    estimates: DataFrame, grids: RedshiftGrids, by: Sequence[str]
) -> DataFrame:
    """Compute each group's histogram of ``zmode`` as ``modes``, using the grid points as bin edges.

    ``objects`` counts all rows with a non-null zmode, and ``outside`` counts those that fall in no bin.
    """
    binned = with_columns(
        grids.attach(estimates.filter("zmode IS NOT NULL")),
        bin=grid_interval_index("xvals", "zmode"),
    )
    counts = binned.groupBy(*by, "grid_points", "bin").agg(*named(n="count(*)"))
    sparse = counts.groupBy(*by, "grid_points").agg(
        *named(
            objects="sum(n)",
            outside=total("if(bin IS NULL, n, 0)"),
            filled="sort_array(collect_list(if(bin IS NULL, NULL, struct(bin, n))))",
        )
    )
    leading_zeros = "array_repeat(0L, f.bin - nvl(get(filled, k - 1).bin, -1) - 1)"
    padded_counts = f"transform(filled, (f, k) -> array_append({leading_zeros}, f.n))"
    trailing_zeros = (
        "array_repeat(0L, grid_points - 2 - nvl(try_element_at(filled, -1).bin, -1))"
    )
    return sparse.select(
        *by,
        "objects",
        "outside",
        *named(modes=f"concat(flatten({padded_counts}), {trailing_zeros})"),
    )


def explode_histograms(histograms: DataFrame) -> DataFrame:
    """Explode histograms with ``xvals`` to long format: one row per ``bin``, with ``z_low``, ``z_high`` and ``modes``."""
    other_cols = [name for name in histograms.columns if name != "modes"]
    bins = histograms.selectExpr(*other_cols, "posexplode(modes) AS (bin, modes)")
    return with_columns(bins, z_low="xvals[bin]", z_high="xvals[bin + 1]").drop("xvals")

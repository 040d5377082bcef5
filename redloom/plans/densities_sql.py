"""DuckDB reference SQL for the queries on stored densities, run against views of the standard tables."""


def area(values: str) -> str:
    """Return a SQL expression that integrates an array over ``grid`` using the trapezoidal rule."""
    return f"list_sum([(grid[k + 1] - grid[k]) * ({values}[k] + {values}[k + 1]) / 2 FOR k IN range(1, len(grid))])"


GRIDDED = """
SELECT *, coalesce(len(yvals) = len(grid) AND len([y FOR y IN yvals IF isfinite(y)]) = len(grid), false) AS usable
FROM (
    SELECT stored_pdfs.*, algorithm, xvals IS NULL AS default_grid,
        coalesce(xvals, [k * 0.01::DOUBLE FOR k IN range(301)]) AS grid
    FROM stored_pdfs LEFT JOIN runs USING (run_id))"""


def stacks(keys: str) -> str:
    """Build a query that aggregates usable rows by ``keys`` and ``grid`` into a summed ``density`` and counts."""
    return f"""
    SELECT {keys}, grid, count(DISTINCT run_id) AS n_runs, count(DISTINCT (run_id, rel_path)) AS n_files,
        count(*) AS objects, list_reduce(list(yvals), lambda a, b: [p[1] + p[2] FOR p IN list_zip(a, b)]) AS density
    FROM ({GRIDDED}) WHERE usable GROUP BY ALL"""


_MOMENT = "[grid[j] * yvals[j] FOR j IN range(1, len(grid) + 1)]"

ENSEMBLE_INVENTORY = f"""
SELECT run_id, rel_path, len(grid)::INTEGER AS grid_points, default_grid, count(*) AS objects,
    count(yvals) AS with_yvals, count(*) FILTER (len(yvals) != len(grid)) AS wrong_length,
    count(*) FILTER (usable) AS usable,
    count(*) FILTER (gauss_mean IS NOT NULL AND gauss_std IS NOT NULL) AS with_gaussian, count(zmode) AS with_zmode
FROM ({GRIDDED}) GROUP BY 1, 2, 3, 4"""

NORMALIZE_PDFS = f"""
SELECT run_id, rel_path, row_no, area, CASE WHEN area > 0 THEN [y / area FOR y IN yvals] END AS yvals
FROM (SELECT *, {area("yvals")} AS area FROM ({GRIDDED}) WHERE usable)"""

PDF_POINT_ESTIMATES = f"""
SELECT run_id, rel_path, row_no,
    CASE WHEN usable AND {area("yvals")} > 0 THEN {area("moment")} / {area("yvals")} END AS z_mean,
    CASE WHEN usable THEN grid[list_position(yvals, list_max(yvals))] END AS z_peak,
    CASE WHEN usable THEN list_max(yvals) END AS peak
FROM (SELECT *, {_MOMENT} AS moment FROM ({GRIDDED}))"""

REGRID_PDFS = f"""
WITH usable AS (SELECT * FROM ({GRIDDED}) WHERE usable),
plans AS (
    SELECT grid, [{{'z': z, 'k': least(len([x FOR x IN grid IF x <= z]), len(grid) - 1)}}
        FOR z IN [j * 0.025::DOUBLE FOR j IN range(121)]] AS points
    FROM (SELECT DISTINCT grid FROM usable))
SELECT run_id, rel_path, row_no,
    [if(p.z BETWEEN grid[1] AND grid[-1],
        yvals[p.k] + (yvals[p.k + 1] - yvals[p.k]) * (p.z - grid[p.k]) / (grid[p.k + 1] - grid[p.k]), 0)
     FOR p IN points] AS yvals
FROM usable JOIN plans USING (grid)"""

GAUSSIAN_PDFS_TO_GRID = f"""
SELECT run_id, rel_path, row_no, curve AS yvals, {area("curve")} AS area
FROM (
    SELECT *, [if(y < 1e-300, 0, y) FOR y IN
        [exp(-pow((z - gauss_mean) / gauss_std, 2) / 2) / (gauss_std * sqrt(2 * pi())) FOR z IN grid]] AS curve
    FROM ({GRIDDED}) WHERE isfinite(gauss_mean) AND isfinite(gauss_std) AND gauss_std > 0)"""

STACK_PDFS_BY_FILE = (
    f"SELECT run_id, rel_path, objects, density FROM ({stacks('run_id, rel_path')})"
)

STACK_RUN_PDFS = f"""
SELECT run_id, (generate_subscripts(grid, 1) - 1)::INTEGER AS bin, unnest(grid) AS z, unnest(density) AS density,
    objects, stored - objects AS skipped
FROM ({stacks("run_id")}) JOIN (SELECT run_id, count(*) AS stored FROM stored_pdfs GROUP BY 1) USING (run_id)"""

STACK_SUMMARY = f"""
SELECT run_id, objects,
    round_even({area("moment")} / area * 100, 0) / 100 AS z_mean,
    round_even(list_max(yvals) / area * 100, 0) / 100 AS peak,
    CASE WHEN area > 0 THEN round_even(grid[list_position(yvals, list_max(yvals))] * 100, 0) / 100 END AS z_peak
FROM (
    SELECT *, {_MOMENT} AS moment, CASE WHEN {area("yvals")} > 0 THEN {area("yvals")} END AS area
    FROM (SELECT *, density AS yvals FROM ({stacks("run_id")})))"""

MERGE_PARTIAL_STACKS = f"""
SELECT algorithm, (row_number() OVER (PARTITION BY algorithm ORDER BY len(grid), grid))::INTEGER AS grid_no,
    grid AS xvals, n_runs, n_files, objects, density
FROM ({stacks("algorithm")}) WHERE algorithm IS NOT NULL"""


def histograms(keys: str) -> str:
    """Build a query for the histogram (``modes``) of point estimates, grouped by ``keys`` and ``grid``."""
    return f"""
    SELECT {keys}, grid, len(zmodes) AS objects,
        [len([z FOR z IN zmodes IF z >= grid[k] AND (z < grid[k + 1] OR z = grid[k + 1] AND k + 1 = len(grid))])
         FOR k IN range(1, len(grid))] AS modes
    FROM (SELECT {keys}, grid, list(zmode) AS zmodes FROM ({GRIDDED}) WHERE zmode IS NOT NULL GROUP BY ALL)"""


ZMODE_HISTOGRAM_BY_FILE = f"""
SELECT run_id, rel_path, objects, (objects - list_sum(modes))::BIGINT AS outside, modes
FROM ({histograms("run_id, rel_path")})"""

ZMODE_HISTOGRAM = f"""
SELECT run_id, (generate_subscripts(modes, 1) - 1)::INTEGER AS bin, unnest(grid[:-2]) AS z_low,
    unnest(grid[2:]) AS z_high, unnest(modes) AS modes, objects
FROM ({histograms("run_id")})"""

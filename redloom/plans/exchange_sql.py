"""DuckDB reference SQL for the HDF5 round-trip queries, run against views of the standard tables."""

from redloom.plans.catalogs_sql import repeat_per_band
from redloom.plans.densities_sql import GRIDDED


def nan_to_null(column: str) -> str:
    """Return a select expression that replaces NaN with null in ``column``."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


HDF5_CATALOG_EXCHANGE = f"""
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1 AS row_index,
    {nan_to_null("coord_ra")}, {nan_to_null("coord_dec")},
    {repeat_per_band(nan_to_null("mag_{b}"))}, {repeat_per_band(nan_to_null("magerr_{b}"))}
FROM mag_objects"""

HDF5_ENSEMBLE_EXCHANGE = f"""
SELECT run_id, rel_path, row_number() OVER (PARTITION BY run_id, rel_path ORDER BY row_no) - 1 AS row_index, yvals,
    {nan_to_null("zmode")}, len(grid)::INTEGER AS grid_points, grid[-1] AS z_max
FROM ({GRIDDED}) WHERE usable"""

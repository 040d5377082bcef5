"""SQL expressions for a redshift density, stored as an array of values on an ascending grid."""


def is_valid_density(values: str, n_points: str) -> str:
    """Check that a density has one finite value per grid point.

    Null elements are rejected because ``array_contains`` returns null if it finds no match in an array with nulls.
    """
    return (
        f"coalesce(size({values}) = {n_points} AND array_max({values}) < double('inf') "
        f"AND NOT array_contains({values}, double('-inf')), false)"
    )


def grid_interval_index(grid: str, z: str) -> str:
    """Return the index of the grid interval containing a redshift, or null outside the grid.

    Intervals are half-open, except the last, which is closed. The fast path estimates the index by dividing by
    the grid step. Point estimates often fall exactly on a grid point and grids may be non-uniform, so the index
    is verified exactly, with a search as the fallback.
    """
    first = f"{grid}[0]"
    last = f"element_at({grid}, -1)"
    n_intervals = f"(size({grid}) - 1)"
    approx_index = f"int(({z} - {first}) / ({last} - {first}) * {n_intervals} + 1e-9)"
    sorted_desc = f"sort_array(array_append({grid}, {z}), false)"
    return (
        f"CASE WHEN NOT {z} BETWEEN {first} AND {last} THEN NULL WHEN {z} = {last} THEN {n_intervals} - 1 "
        f"WHEN {grid}[{approx_index}] <= {z} AND {z} < get({grid}, {approx_index} + 1) THEN {approx_index} "
        f"ELSE size({grid}) - int(array_position({sorted_desc}, {z})) END"
    )

"""DuckDB reference SQL for the catalog queries, run against views of the standard tables."""

from redloom.bands import BANDS, EXTINCTION_PER_EBV, MAGNITUDE_LIMITS


def repeat_per_band(template: str, separator: str = ", ") -> str:
    """Repeat a SQL template for each band, substituting ``{b}``, ``{limit}`` and ``{extinction}``."""
    with_casts = template.replace("{limit}", "{limit}::DOUBLE").replace(
        "{extinction}", "{extinction}::DOUBLE"
    )
    return separator.join(
        with_casts.format(
            b=b, limit=MAGNITUDE_LIMITS[b], extinction=EXTINCTION_PER_EBV[b]
        )
        for b in BANDS
    )


def finite_or_null(value: str) -> str:
    """Return a SQL expression that casts finite values to double and is null otherwise."""
    return f"(CASE WHEN isfinite({value}) THEN ({value})::DOUBLE END)"


def flux_to_magnitude_sql(flux: str) -> str:
    """Build a query that converts the raw catalog's ``{b}_<flux>`` columns to magnitudes and magnitude errors."""
    flux_expr = finite_or_null(f"{{b}}_{flux}")
    error_expr = finite_or_null(f"{{b}}_{flux}err")
    return f"""
    SELECT source_file, row_no, objectid, {finite_or_null("coord_ra")} AS coord_ra, {finite_or_null("coord_dec")} AS coord_dec,
        detect_isprimary,
        {repeat_per_band(f"CASE WHEN {flux_expr} > 0 THEN 31.4 - 2.5 * log10({flux_expr}) END AS mag_{{b}}")},
        {repeat_per_band(finite_or_null(f"{error_expr} / (nullif({flux_expr}, 0) * 0.4 * ln(10))") + " AS magerr_{b}")}
    FROM raw_objects"""


def assign_chunks_sql(rows: str, limit: int) -> str:
    """Build a query that adds each row's file ``stem``, chunk index (``piece``) and chunk name (``piece_name``)."""
    row_index = "row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1"
    row_count = "count(*) OVER (PARTITION BY source_file)"
    return rf"""
    SELECT *, stem || '-part' || piece AS piece_name FROM (
        SELECT *, regexp_replace(source_file, '\.[^./]*$', '') AS stem,
            floor(({row_index}) / ceil({row_count} / ceil({row_count} / {limit})))::BIGINT AS piece
        FROM ({rows}))"""


def sky_coordinates_sql(table: str) -> str:
    """Build a query for each row's Galactic coordinates, polar image coordinates and HEALPix index."""
    dec = "radians(coord_dec)"
    delta_ra = "radians(coord_ra - 192.85948)"
    pole_dec = "radians(27.12825)"
    interleaved_bits = " + ".join(
        f"(px >> {bit} & 1) * {4**bit} + (py >> {bit} & 1) * {2 * 4**bit}"
        for bit in range(6)
    )
    return f"""
    WITH galactic AS (
        SELECT source_file, row_no,
            degrees(asin(least(1, greatest(-1,
                sin({dec}) * sin({pole_dec}) + cos({dec}) * cos({pole_dec}) * cos({delta_ra}))))) AS glat,
            (360 + 122.93192 - degrees(atan2(cos({dec}) * sin({delta_ra}),
                sin({dec}) * cos({pole_dec}) - cos({dec}) * sin({pole_dec}) * cos({delta_ra})))) % 360 AS glon
        FROM {table} WHERE isfinite(coord_ra) AND isfinite(coord_dec) AND abs(coord_dec) <= 90),
    placed AS (
        SELECT *, (CASE WHEN glat >= 0 THEN 1 ELSE -1 END)::BIGINT AS hemisphere, sin(radians(glat)) AS s,
            64 * sqrt(1 - abs(s)) AS radius,
            least(127, greatest(0, 63.5 + radius * cos(radians(glon)))) AS x,
            least(127, greatest(0, 63.5 - hemisphere * radius * sin(radians(glon)))) AS y,
            glon / 90 AS t, abs(s) > 2 / 3 AS in_cap, 64 * sqrt(3 * (1 - abs(s))) AS ring
        FROM galactic),
    lines AS (
        SELECT *,
            if(in_cap, least(63, floor((t % 1) * ring)), floor(64 * (0.5 + t) - 48 * s))::BIGINT AS rising,
            if(in_cap, least(63, floor((1 - t % 1) * ring)), floor(64 * (0.5 + t) + 48 * s))::BIGINT AS falling
        FROM placed),
    faces AS (
        SELECT *,
            CASE WHEN in_cap THEN floor(t)::BIGINT + if(s > 0, 0, 8)
                WHEN rising // 64 = falling // 64 THEN 4 + rising // 64 % 4
                WHEN rising // 64 < falling // 64 THEN rising // 64 ELSE falling // 64 + 8 END AS face,
            CASE WHEN NOT in_cap THEN falling % 64 WHEN s > 0 THEN 63 - falling ELSE rising END AS px,
            CASE WHEN NOT in_cap THEN 63 - rising % 64 WHEN s > 0 THEN 63 - rising ELSE falling END AS py
        FROM lines)
    SELECT source_file, row_no, glon, glat, hemisphere, x, y, face * 4096 + {interleaved_bits} AS pixel
    FROM {table} LEFT JOIN faces USING (source_file, row_no)"""


def is_detected(mag: str) -> str:
    """Return a SQL predicate that is true when a magnitude is finite and not a sentinel value."""
    return f"coalesce(isfinite({mag}) AND abs({mag}) < 99, false)"


PHOTOMETRY = f"{repeat_per_band('mag_{b}')}, {repeat_per_band('magerr_{b}')}"
IDENTITY = "source_file, row_no, objectid, coord_ra, coord_dec, detect_isprimary"
IS_COMPLETE = " AND ".join(
    f"isfinite({name})" for name in f"coord_ra, coord_dec, {PHOTOMETRY}".split(", ")
)
IN_RANGE = repeat_per_band("mag_{b} > 16 AND mag_{b} < 26", " AND ")
_DETECTED = is_detected("mag_{b}")

SKY_PIXELS = f"""
SELECT source_file, row_no, glon, glat, hemisphere, floor(x)::BIGINT AS ix, floor(y)::BIGINT AS iy, pixel
FROM ({sky_coordinates_sql("raw_objects")})"""

REDDENING_FROM_POLAR_MAP = f"""
WITH corners AS (
    SELECT *, floor(x)::BIGINT + corner % 2 AS ix, floor(y)::BIGINT + corner // 2 AS iy
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS corner FROM ({sky_coordinates_sql("raw_objects")})))
SELECT source_file, row_no, sum((1 - abs(x - ix)) * (1 - abs(y - iy)) * ebv::DOUBLE) AS ebv
FROM corners LEFT JOIN dust_polar USING (hemisphere, ix, iy) GROUP BY ALL"""

DEREDDENED = f"""
SELECT * REPLACE ({repeat_per_band("mag_{b} - ebv * {extinction} AS mag_{b}")})
FROM ({flux_to_magnitude_sql("cmodelflux")}) JOIN ({REDDENING_FROM_POLAR_MAP}) USING (source_file, row_no)"""

SCIENCE_SAMPLE = f"FROM ({DEREDDENED}) WHERE detect_isprimary AND {IS_COMPLETE} AND mag_i < 24.5 AND {IN_RANGE}"

PREPROCESS_PRIMARY_DEREDDENED = f"""
SELECT {IDENTITY}, {repeat_per_band("round_even(mag_{b} * 10000, 0) / 10000 AS mag_{b}")},
    {repeat_per_band("round_even(magerr_{b} * 10000, 0) / 10000 AS magerr_{b}")}, piece_name
FROM ({assign_chunks_sql(DEREDDENED, 130_000)}) WHERE detect_isprimary"""

PREPROCESS_MAGNITUDE_CATALOG = f"""
SELECT source_file, row_no, objectid, {finite_or_null("coord_ra")} AS coord_ra, {finite_or_null("coord_dec")} AS coord_dec,
    detect_isprimary,
    {repeat_per_band("round_even(" + finite_or_null("mag_{b}") + " * 100, 0) / 100 AS mag_{b}")},
    {repeat_per_band("round_even(" + finite_or_null("magerr_{b}") + " * 100, 0) / 100 AS magerr_{b}")}, piece_name
FROM ({assign_chunks_sql("SELECT * FROM mag_objects", 150_000)})"""

PREPROCESS_CUSTOM_TEMPLATES = f"""
SELECT source_file, row_no, objectid, {repeat_per_band("mag_{b} AS {b}magnitude")}, {repeat_per_band("magerr_{b} AS {b}error")},
    stem || '-' || piece || '.pq' AS out_file
FROM ({assign_chunks_sql(flux_to_magnitude_sql("gaap1p0flux"), 500_000)})"""

SPLIT_FILES_EVENLY = f"""
SELECT source_file, piece, piece_name, count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM ({assign_chunks_sql("SELECT source_file, row_no FROM raw_objects", 100)}) GROUP BY ALL"""

STANDARDIZE_NESTED_CATALOG = f"""
SELECT id, {repeat_per_band("photometry.mag_{b}_lsst AS mag_{b}, photometry.mag_err_{b}_lsst AS magerr_{b}")},
    photometry.redshift AS redshift
FROM nested_objects"""

CLEANING_CUT_COUNTS = f"""
SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (detect_isprimary) AS n_primary,
    count(*) FILTER (detect_isprimary AND {IS_COMPLETE}) AS n_complete,
    count(*) FILTER (detect_isprimary AND {IS_COMPLETE} AND mag_i < 24.5) AS n_bright,
    count(*) FILTER (detect_isprimary AND {IS_COMPLETE} AND mag_i < 24.5 AND {IN_RANGE}) AS n_clean
FROM ({flux_to_magnitude_sql("cmodelflux")}) GROUP BY source_file"""

DEREDDEN_WITH_PIXEL_MAP = f"""
SELECT source_file, row_no, ebv::DOUBLE AS ebv,
    {repeat_per_band("if(" + _DETECTED + ", mag_{b} - ebv::DOUBLE * {extinction}, " + finite_or_null("mag_{b}") + ") AS mag_{b}")},
    {repeat_per_band(finite_or_null("magerr_{b}") + " AS magerr_{b}")}
FROM mag_objects JOIN ({sky_coordinates_sql("mag_objects")}) USING (source_file, row_no) LEFT JOIN dust_pixels USING (pixel)"""

ESTIMATOR_FEATURES = f"""
SELECT *, mag_u - mag_g AS colour_ug, mag_g - mag_r AS colour_gr, mag_r - mag_i AS colour_ri,
    mag_i - mag_z AS colour_iz, mag_z - mag_y AS colour_zy
FROM (
    SELECT source_file, row_no, ({repeat_per_band(_DETECTED + "::INTEGER", " + ")}) AS n_detected,
        {repeat_per_band("if(" + _DETECTED + ", mag_{b}, {limit}) AS mag_{b}")},
        {repeat_per_band("if(" + _DETECTED + " AND isfinite(magerr_{b}) AND magerr_{b} > 0, magerr_{b}, 0.1) AS magerr_{b}")}
    FROM mag_objects)"""

_ONE_BAND = "SELECT *, '{b}' AS band, mag_{b} AS mag, magerr_{b} AS err, {limit} AS lim FROM mag_objects"

FIT_FLUXES = f"""
WITH classified AS (
    SELECT *, CASE WHEN mag IS NULL OR NOT isfinite(mag) OR mag >= 99 THEN 'undetected'
        WHEN mag <= -99 OR err IS NULL OR NOT isfinite(err) THEN 'unobserved' ELSE 'detected' END AS state
    FROM ({repeat_per_band(_ONE_BAND, " UNION ALL ")}))
SELECT source_file, row_no, band, state, if(state = 'detected', pow(10, 0.4 * (31.4 - mag)), 0) AS flux,
    CASE state WHEN 'unobserved' THEN 0 WHEN 'undetected' THEN 1 / pow(10, 0.8 * (31.4 - lim))
        ELSE 1 / (pow(0.4 * ln(10) * flux, 2) * (pow(greatest(err, 0.005), 2) + 0.0001)) END AS weight
FROM classified"""

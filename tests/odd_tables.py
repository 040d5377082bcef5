"""Small versions of the standard tables in which almost every row is an edge case.

All names, log lines and measurements are synthetic test data, and many are deliberately malformed.
"""

import random
import re
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from redloom.bands import BANDS

FILE_NAMES = [
    "plain.parq",
    "no extension",
    "a.b/c d/two.dots.pq",
    "dotted.folder/bare",
    "_under/.hidden.pq",
    "50%25 + more=less/ünï#[1]{2}*?.pq",
    "with:colon/%2E.pq",
    "../outside.pq",
]
BATCH_LOGS = [
    "slurm-7.out",
    "slurm-007.out",
    "slurm-10.out",
    "slurm-3.out\n",
    "a/w.err",
    "x.ERR",
]
POOL_LOGS = ["pool.log", "other.log", "Pool.log", "sub dir/_pool.log"]
GRIDS = [
    None,
    [0.0, 1.0, 2.0, 3.0],
    [0.1, 0.3, 0.35, 2.5],
    [0.0, 0.5],
    [0.0, 0.7],
    [k * 0.01 for k in range(301)],
]
# Just before the daylight saving time transition in New York, when 02:00 jumps to 03:00.
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 59, 50)


def write_edge_case_tables(folder, reference_dir, seed=0):
    """Write the edge-case tables using the schemas in ``reference_dir``, and copy the static tables from there."""
    draw = random.Random(seed)
    tables = {
        "raw_objects": _make_catalog_rows(draw, _fluxes),
        "mag_objects": _make_catalog_rows(draw, _make_magnitudes),
        "spec_objects": _make_labelled_rows(draw),
        "nested_objects": _make_nested_rows(draw),
        "runs": _make_run_rows(draw),
        "stored_pdfs": _make_density_rows(draw),
        "run_files": _make_listing_rows(draw),
        "run_logs": _make_log_rows(draw, BATCH_LOGS, _make_batch_lines)
        + _make_error_logs(),
        "pool_logs": _make_log_rows(draw, POOL_LOGS, _make_pool_lines),
    }
    for name, rows in tables.items():
        draw.shuffle(rows)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{reference_dir}/{name}.parquet")
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    for name in ("spectral_curves", "dust_polar", "dust_pixels"):
        pq.write_table(
            pq.read_table(f"{reference_dir}/{name}.parquet"), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _maybe_edge_case(draw, default, edge_cases, edge_rate=0.1):
    return draw.choice(edge_cases) if draw.random() < edge_rate else default


def _add_duplicates(draw, rows):
    return rows + draw.choices(rows, k=len(rows) // 3)


def _make_catalog_rows(draw, make_photometry):
    rows = []
    for file_index, name in enumerate(FILE_NAMES):
        for row_no in draw.sample(
            range(-70_000, 200_000), [250, 1, 101, 12, 12, 12, 12, 12][file_index]
        ):
            missing_id = make_photometry is _make_magnitudes and (
                file_index == 2 or draw.random() < 0.1
            )
            rows.append(
                make_photometry(draw)
                | {
                    "source_file": name,
                    "row_no": row_no,
                    "objectid": None if missing_id else 2**60 + draw.randrange(300),
                    "tract": 1,
                    "coord_ra": _maybe_edge_case(
                        draw, draw.uniform(0, 360), [None, nan, inf, -999.0, 0.0, 400.0]
                    ),
                    "coord_dec": _maybe_edge_case(
                        draw,
                        draw.uniform(-90, 90),
                        [None, nan, -inf, -999.0, 90.0, -90.0, 90.5],
                    ),
                    "detect_isprimary": _maybe_edge_case(
                        draw, True, [False, None], 0.2
                    ),
                }
            )
    return rows


def _fluxes(draw):
    edge_rate = draw.choice([0, 0, 0.1, 0.9])
    values = {}
    edge_cases = [None, nan, inf, -inf, 0.0, -5.0, 1e-35, 1e30]
    for column in (
        f"{band}_{kind}flux" for band in BANDS for kind in ("cmodel", "gaap1p0")
    ):
        values[column] = _maybe_edge_case(
            draw, 10 ** draw.uniform(2.5, 3.5), edge_cases, edge_rate
        )
        values[column + "err"] = _maybe_edge_case(
            draw, draw.uniform(5, 300), [None, nan, inf, 0.0, -3.0], edge_rate
        )
    return values


def _make_magnitudes(draw):
    edge_rate = draw.choice([0, 0, 0.1, 0.5, 1])
    values = {}
    missing_values = [None, nan, inf, -inf, 99.0, -99.0, 120.0, -120.0]
    edge_cases = missing_values + draw.choice(
        [[], [16.0, 24.5, 26.0, 16.005, 24.125, -0.2, 60.0]]
    )
    for band in BANDS:
        values[f"mag_{band}"] = _maybe_edge_case(
            draw, draw.uniform(22, 24.8), edge_cases, edge_rate
        )
        values[f"magerr_{band}"] = _maybe_edge_case(
            draw, draw.uniform(0, 0.3), [None, nan, inf, 0.0, -1.0, 80.0], edge_rate / 2
        )
    return values


def _make_redshift(draw):
    return _maybe_edge_case(
        draw, draw.uniform(0, 2), [None, nan, inf, -0.1, 0.0, 3.0, 3.5, 0.005], 0.2
    )


def _make_labelled_rows(draw):
    sed_types = [0, 1, 2, None]
    labels = [
        {
            "objectid": k // 2,
            "redshift": _make_redshift(draw),
            "sed_type": draw.choice(sed_types),
        }
        for k in range(90)
    ]
    return _add_duplicates(draw, [_make_magnitudes(draw) | label for label in labels])


def _make_nested_rows(draw):
    def make_photometry():
        fields = {
            name.replace("magerr", "mag_err") + "_lsst": value
            for name, value in _make_magnitudes(draw).items()
        }
        return fields | {"redshift": _make_redshift(draw)}

    return [
        {"id": k, "photometry": _maybe_edge_case(draw, make_photometry(), [None])}
        for k in range(60)
    ]


def _make_run_rows(draw):
    arguments = [None, [], ["a"], ["a", None], [None, "a"]]
    return [
        {
            "run_id": run_id,
            "process_name": "trial",
            "user_name": draw.choice([None, "someone"]),
            "algorithm": draw.choice(["basis", "Basis"]),
            "remark": draw.choice([None, "", "two\nlines ✓"]),
            "created_at": BASE_TIMESTAMP,
            "arguments": arguments[run_id % 5],
            "old_arguments": _maybe_edge_case(
                draw, arguments[run_id % 5], arguments, 0.3
            ),
            "xvals": GRIDS[run_id % len(GRIDS)],
        }
        for run_id in range(1, 13)
    ]


def _make_density_rows(draw):
    rows = []
    edge_modes = [None, nan, inf, -0.0, -1.0, 0.33, 3.0]
    for run_id in range(12):
        grid = GRIDS[run_id % len(GRIDS)] or GRIDS[-1]
        for row_no in range(1 if run_id == 9 else 14):
            values = [draw.choice([0.0, 0.5, 2.0, -0.25]) for _ in grid]
            corrupted = [[invalid, *values[1:]] for invalid in (None, nan, inf, -inf)]
            edge_values = [
                None,
                [],
                values[1:],
                [0.0] * len(grid),
                [-1.0] * len(grid),
                *corrupted,
            ]
            rows.append(
                {
                    "run_id": run_id,
                    "rel_path": draw.choice(FILE_NAMES[2:6]),
                    "row_no": row_no * 9_000,
                    "yvals": _maybe_edge_case(
                        draw, values, edge_values, 1 if run_id in (8, 9) else 0.4
                    ),
                    "gauss_mean": draw.choice([None, nan, inf, -1.0, 0.0, 0.4, 2.9]),
                    "gauss_std": draw.choice(
                        [None, nan, inf, 0.0, -0.1, 0.01, 0.3, 5.0]
                    ),
                    "zmode": (
                        None
                        if run_id == 7
                        else _maybe_edge_case(draw, draw.choice(grid), edge_modes, 0.4)
                    ),
                }
            )
    return rows


def _make_listing_rows(draw):
    rows = []
    names = [
        "a.h5",
        "d/b.h5",
        "d/inprogress_b.h5",
        "inprogress_a.h5",
        "inprogress_d/c.h5",
        "e",
        "f",
        "g",
        "h",
        "G",
    ]
    edge_cases = [
        None,
        ("meta/xvals", 900),
        (None, 700),
        ("data/yvals", None),
        ("mag_u", 0),
        ("ancil/zmode", 7),
    ]
    for run_id in range(12):
        for folder in ["log"] if run_id == 4 else ["input", "output", "Output"]:
            for name in draw.sample(names, 8):
                datasets = [
                    _maybe_edge_case(draw, ("data/yvals", 5), edge_cases, 0.5)
                    for _ in range(draw.choice([0, 1, 2, 3, 3]))
                ]
                rows.append(
                    {
                        "run_id": run_id,
                        "folder": folder,
                        "rel_path": name,
                        "size_bytes": draw.choice([None, 0, 50, 100, 100, 200, 900]),
                        "modified_at": BASE_TIMESTAMP
                        + timedelta(seconds=draw.choice([0, 10, 11, 3_610, 90_000])),
                        "datasets": _maybe_edge_case(draw, datasets, [None]),
                    }
                )
    return _add_duplicates(draw, rows)


def _make_log_rows(draw, file_names, make_lines):
    rows = []
    for run_id in range(12):
        for name in draw.sample(file_names, draw.randrange(1, len(file_names))):
            lines = make_lines(draw)
            line_numbers = sorted(draw.sample(range(-70_000, 400_000), len(lines)))
            rows += [
                {"run_id": run_id, "log_file": name, "line_no": n, "line_text": t}
                for n, t in zip(line_numbers, lines)
            ]
    return _add_duplicates(draw, rows)


def _make_batch_lines(draw):
    lines = []
    for _ in range(draw.choice([1, 3, 60])):
        task_id = draw.randrange(8)
        valid_time = str(
            BASE_TIMESTAMP + timedelta(seconds=draw.choice([0, 5, 10, 15, 20, 4_000]))
        )
        invalid_times = [
            "2024-02-30 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "0000-01-01 00:00:00",
        ]
        timestamp = _maybe_edge_case(
            draw, valid_time, invalid_times
        ) + _maybe_edge_case(draw, "", [".5", ".123456789", ".9999999999999"], 0.3)
        default = f"estimate {_maybe_edge_case(draw, 'a.h5', ['e', 'd/b.h5', '', 'x id=1', 'é: x'], 0.4)} id={task_id:02d}"
        edge_cases = [
            "batch",
            "batch ",
            "",
            default + " ",
            default + "\r",
            "estimate id=1",
            "estimate e id=" + "9" * 19,
        ]
        description = _maybe_edge_case(draw, default, edge_cases, 0.2)
        status = _maybe_edge_case(
            draw, draw.choice(["Starting", "Finished"]), ["starting", "Paused"]
        )
        event = f"{_maybe_edge_case(draw, '', ['[w: 1] ', '1', timestamp + ': Paused: '])}{timestamp}: {status}: {description}"
        host = draw.choice(["n1", "N1", "n 2"])
        failure = f"Error: task failed: ret=0{task_id % 2}, signal=9, id={task_id}, host={host}, slot=3."
        noise = [
            None,
            "",
            " ",
            "HEADROOM",
            "TRACEBAC\u212a",
            "é",
            "e\u0301",
            "\uffff",
            "\U0001f600",
            failure + " ",
        ]
        lines.append(
            draw.choice([event, event, event, event, failure, draw.choice(noise)])
        )
    return lines


def _make_error_logs():
    """Generate log rows from batch log lines converted to the per-task error log format."""

    def to_error_log_format(line):
        line = re.sub(
            r"estimate (.*) id=", r"run estimate input/\1 output/\1 id=", line
        )
        return re.sub(
            r"Error: .* id=(\d+), host=(.*), slot=3\.",
            r"\2: OOM handler ended task \1",
            line,
        )

    file_names = [
        "log/task-a.err",
        "log/deep/task-b.err",
        "log/task-c.ERR",
        "old/log/task-d.err",
    ]
    return _make_log_rows(
        random.Random(1),
        file_names,
        lambda draw: [
            line and to_error_log_format(line) for line in _make_batch_lines(draw)
        ],
    )


def _make_pool_lines(draw):
    def format_line(task_id, offset_seconds, message):
        return f"001 (42.{task_id:03d}.000) {BASE_TIMESTAMP + timedelta(seconds=offset_seconds):%m/%d %H:%M:%S} {message}"

    offsets, is_corrupted, lines = (
        [0, 5, 10, 15, 20, 70_000, 200_000],
        draw.random() < 0.4,
        [],
    )
    for task_id in range(draw.choice([0, 1, 12])):
        host = draw.choice(["10.0.0.1", "10.0.0.10", "10.0.0.2", ""])
        start_index = draw.randrange(len(lines) + 1)
        task_id = task_id % 5 if is_corrupted else task_id
        lines.insert(
            start_index,
            format_line(
                task_id,
                draw.choice(offsets),
                f"Job executing on host: <{host}:9618?x=y:1>",
            ),
        )
        lines.insert(
            draw.randrange(start_index + 1, len(lines) + 1),
            format_line(task_id, draw.choice(offsets), "Job terminated."),
        )
    lines = [text for text in lines if not is_corrupted or draw.random() < 0.8]
    noise = [None, "", "...", "001 (", "\tcode\r0"]
    noise += [
        "001 (1.1.1) 02/30 10:00:00 Job terminated.",
        "001 (1.1.1) 02/29 10:00:00 ",
    ]
    noise += [
        format_line(1, -30, "Job submitted"),
        format_line(2, 3, "job terminated"),
        format_line(3, 4, "Job executing on <nowhere>"),
    ]
    for text in draw.sample(noise, 4):
        lines.insert(draw.randrange(len(lines) + 1), text)
    return lines

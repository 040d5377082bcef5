"""Helpers for building small input files and inspecting output directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from redloom.bands import band_columns


def fluxes(n_rows, flux=1000.0, error=10.0):
    """Build the twelve flux and flux error columns with their default names."""
    values = {"{band}_cModelFlux": flux, "{band}_cModelFluxErr": error}
    return {
        name: [value] * n_rows
        for template, value in values.items()
        for name in band_columns(template)
    }


def make_magnitude_columns(n_rows, mag=22.0, error=0.05):
    """Build the twelve magnitude and magnitude error columns."""
    values = {"mag_{band}": mag, "magerr_{band}": error}
    return {
        name: [value] * n_rows
        for template, value in values.items()
        for name in band_columns(template)
    }


def make_id_columns(n_rows):
    """Build the ID, coordinate and primary flag columns with their raw catalog names."""
    coordinates = {"coord_ra": [60.0] * n_rows, "coord_dec": [-30.0] * n_rows}
    return (
        {"objectId": list(range(n_rows))}
        | coordinates
        | {"detect_isPrimary": [True] * n_rows}
    )


def write(path, columns, **options):
    """Write columns to a Parquet file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, **options)


def list_visible_files(folder):
    """Return the sorted relative paths of files under a directory, skipping hidden files as a scan would."""
    paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return sorted(str(path.relative_to(folder)) for path in paths)


def read_parquet_files(folder):
    """Read each Parquet file under a directory as a dict of columns, keyed by relative path."""
    return {
        name: pq.ParquetFile(Path(folder) / name).read().to_pydict()
        for name in list_visible_files(folder)
    }


def get_file_stamps(folder):
    """Return each file's inode and modification time, for detecting rewrites."""
    file_stats = {
        name: (Path(folder) / name).stat() for name in list_visible_files(folder)
    }
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in file_stats.items()}

"""File I/O on the cluster's shared storage, and recursive Spark scans of folders."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from redloom.functions.paths import strip_prefix
from redloom.session import temporary_conf_default

# Spark skips names that start with a dot or an underscore, and Hadoop rejects colons.
# Names derived from data are stored with these escapes, which also prevent path traversal via "..".
_ESCAPES = {".": "%2E", "_": "%5F", ":": "%3A", "%": "%25"}
_NEEDS_ESCAPE = r"(?<![^/])[._]|:|%(?=2E|5F|3A|25)"

# Hidden temporary name for a file that is being written. It ends with the final file name unless that is too long.
_TEMP_FILE_TEMPLATE = ".inprogress_{token}_{name}"
_MAX_TEMP_BASENAME_LENGTH = 200

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Location:
    """A fully qualified path that resolves to the same file in every process in the cluster."""

    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(f"{self.uri}/{name}")

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(self.uri.rpartition("/")[0])

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def data_file(self, rel_path: str) -> "Location":
        """Return the escaped location of the file under this folder that a scan reports as ``rel_path``."""
        if "" in rel_path.split("/"):
            raise ValueError(f"{rel_path!r} is not a relative file path")
        return self / re.sub(
            _NEEDS_ESCAPE, lambda match: _ESCAPES[match.group()], rel_path
        )

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        filesystem, path = self._open()
        return filesystem.get_file_info(path).is_file

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        filesystem, path = self._open()
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        filesystem, path = self._open()
        filesystem.create_dir(path)

    def reader(self) -> pa.NativeFile:
        """Open the file for random-access reads."""
        filesystem, path = self._open()
        return filesystem.open_input_file(path)

    def read_bytes(self) -> bytes:
        """Read a small file fully into memory."""
        with self.reader() as stream:
            return stream.read()

    @contextmanager
    def writer(self) -> Iterator[pa.NativeFile]:
        """Open a hidden temporary file for writing and rename it to this path on success.

        Readers never see a partial file, and concurrent task attempts cannot interfere with each other.
        """
        filesystem, path = self._open()
        name = self.name if len(self.name.encode()) <= _MAX_TEMP_BASENAME_LENGTH else ""
        temp_path = f"{path.rpartition('/')[0]}/{_TEMP_FILE_TEMPLATE.format(token=uuid.uuid4().hex, name=name)}"
        self.parent.make_folder()
        try:
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as stream:
                yield stream
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically."""
        with self.writer() as stream:
            stream.write(content)

    def drafts(self) -> list[tuple[str, fs.FileInfo]]:
        """List this folder's uncommitted ``writer`` files with their target names. Spark does not list these."""
        filesystem, path = self._open()
        pattern = re.compile(
            _TEMP_FILE_TEMPLATE.format(token="[0-9a-f]+", name="(.*)"), re.DOTALL
        )
        entries = (
            filesystem.get_file_info(fs.FileSelector(path)) if self.is_folder() else []
        )
        return [
            (_unescape_name(match[1]), entry)
            for entry in entries
            if (match := pattern.fullmatch(entry.base_name))
        ]

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a temporary subfolder and delete it recursively on exit."""
        folder = self / f"temporary-{uuid.uuid4().hex}"
        filesystem, path = folder._open()
        filesystem.create_dir(path)
        try:
            yield folder
        finally:
            with suppress(OSError):
                filesystem.delete_dir(path)

    def _parts(self) -> tuple[str, str, str]:
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", self.uri
        ).groups("")
        return scheme, authority, path

    def _open(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = self._parts()
        if scheme == "file":
            return fs.LocalFileSystem(), path
        filesystem, base_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return filesystem, base_path.rstrip("/") + path

    def relative_path(self, file_uri: str = "_metadata.file_path") -> str:
        """Return a SQL expression for a scanned file's decoded, unescaped path relative to this folder."""
        depth = self._parts()[2].rstrip("/").count("/")
        has_authority = f"endswith(substring_index({file_uri}, '/', 2), '/')"
        folder = (
            f"substring_index({file_uri}, '/', {depth} + if({has_authority}, 3, 1))"
        )
        encoded = strip_prefix(file_uri, folder)
        decoded = f"url_decode(replace({encoded}, '+', '%2B'))"
        for character, escape in _ESCAPES.items():
            decoded = f"replace({decoded}, '{escape}', '{character}')"
        return f"if(contains({encoded}, '%'), {decoded}, {encoded})"


def resolve_location(
    spark: SparkSession, path: str, base: Location | None = None
) -> Location:
    """Qualify a path the way Spark's readers do. Relative paths are resolved against ``base``, if given."""
    sc = spark.sparkContext
    hadoop_path_cls = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    hadoop_path = (
        hadoop_path_cls(base.uri, str(path)) if base else hadoop_path_cls(str(path))
    )
    return Location(
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_input_root(
    spark: SparkSession, path: str, patterns: Sequence[str] = ()
) -> tuple[Location, Sequence[str]]:
    """Return the root folder and glob patterns for an input, which may be a folder or a single file."""
    location = resolve_location(spark, path)
    if location.is_file():
        return location.parent, [_escape_glob(location.name)]
    if not location.is_folder():
        raise FileNotFoundError(f"The input {path} does not exist")
    return location, patterns


def scan_tree(
    spark: SparkSession, root: Location, patterns: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Recursively scan all files under a folder, or only those matching the glob patterns within it.

    ``options`` are passed to ``DataFrameReader.load``.
    """
    escaped_root = _escape_glob(root.uri)
    # Pass a single pattern twice, or Spark first tries it as a folder and logs a stack trace. No file is read twice.
    paths = [f"{escaped_root}/{pattern}" for pattern in patterns] * (
        2 if len(patterns) == 1 else 1
    ) or [escaped_root]
    return _load(spark, paths, options)


def scan_files(spark: SparkSession, uris: Sequence[str], **options: Any) -> DataFrame:
    """Scan exactly the given files, without glob expansion."""
    return _load(spark, list(map(_escape_glob, uris)), options)


def _load(spark: SparkSession, paths: list[str], options: dict[str, Any]) -> DataFrame:
    """Load the paths with capped listing parallelism, since Spark would otherwise launch one task per folder."""
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    with temporary_conf_default(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        listing_parallelism,
    ):
        return spark.read.load(paths, recursiveFileLookup=True, **options)


def _unescape_name(name: str) -> str:
    for character, escape in _ESCAPES.items():
        name = name.replace(escape, character)
    return name


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

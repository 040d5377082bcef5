"""Read and write WACZ web archives: ZIP packages of WARC files, stored without ZIP compression, and CDXJ indexes.

Packages are never extracted. The ZIP central directory locates the members, and the indexes locate the
records within them. The index is exposed as a DataFrame that can be filtered first, and the selected records
are then fetched by byte range. The task count scales with the bytes to read, regardless of package size.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redloom.llm.bloom import bloom_left_join
from redloom.llm.rows import pack_rows, project, text_or_empty, unpack_rows
from redloom.llm.texts import blocks
from redloom.llm.warc import RECORD_SCHEMA, Capture, parse_index_line, parse_record
from redloom.llm.zip_directory import STORED, read_central_directory
from redloom.session import stored
from redloom.sources.storage import Location, resolve_location, scan_tree

# Roll over to a new WARC member at this size, which bounds the index lines a task holds in memory.
MEMBER_BYTES = 128 * 2**20

# Records that start in the same stripe of a package are read by one task. Reads up to GAP_BYTES apart are coalesced.
STRIPE_BYTES = 2 * 2**20
GAP_BYTES = 2**16
BYTES_PER_TASK = 64 * 2**20

_INDEX_SCHEMA = (
    "package string, url string, timestamp string, offset bigint, length bigint"
)
_INDEX_ENDINGS = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row, one package per task, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response and the others as revisits of it. Null IDs rank last, and rows that tie for the smallest ID are all
    responses. A null html becomes an empty payload, and a null url becomes ``about:blank``. Empty input produces
    an empty folder. A retried task overwrites its own package, which becomes visible only once complete.
    """
    spark = pages.sparkSession
    root = resolve_location(spark, folder)
    root.make_folder()
    if not _list_packages(spark, root).isEmpty():
        raise FileExistsError(f"{folder} holds archives already")

    payload = text_or_empty("html").cast("binary")
    captures = project(
        pages, "page_id", "url", payload=payload, digest=F.sha2(payload, 256)
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    captures = bloom_left_join(
        captures, stored(duplicates, "repeated-payloads"), ["digest"]
    )
    captures = captures.withColumn(
        "original", F.expr("if(page_id <=> first, NULL, first)")
    ).select(*Capture._fields)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = captures.mapInArrow(
        partial(_write_package, root, date), "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in the packages under ``folder``, with its byte range within the package.

    Reading fails with an error naming the package if it is corrupt, or if its WARC members are
    ZIP-compressed or have no index.
    """
    root = resolve_location(spark, folder)
    schema = StructType.fromDDL(_INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packages = (
            root.data_file(name)
            for batch in batches
            for name in batch["name"].to_pylist()
        )
        return _to_record_batches(
            chain.from_iterable(map(_iter_index_entries, packages)),
            arrow_schema,
            rows_at_once=8192,
        )

    return _list_packages(spark, root).mapInArrow(list_entries, schema)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the given ``read_index`` rows. Revisits have an empty ``payload``."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, entries in groupby(
            chain.from_iterable(map(_batch_to_tuples, batches)), itemgetter(0)
        ):
            with _open_package(Location(package)) as file:
                stripes = (
                    [entry[2:] for entry in stripe]
                    for _, stripe in groupby(entries, itemgetter(1))
                )
                records = (
                    record
                    for ranges in stripes
                    for record in _read_ranges(file, ranges)
                )
                yield from _to_record_batches(
                    map(parse_record, records), arrow_schema, rows_at_once=256
                )

    byte_ranges = index.selectExpr(
        "package", f"`offset` div {STRIPE_BYTES} AS stripe", "`offset`", "length"
    )
    byte_ranges = stored(byte_ranges, "record-places")
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    # Spark would size partitions by these tiny index rows rather than by the bytes they reference.
    n_partitions = max(
        2 * parallelism,
        (byte_ranges.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK,
    )
    by_stripe = byte_ranges.repartition(
        n_partitions, "package", "stripe"
    ).sortWithinPartitions("package", "offset")
    return by_stripe.mapInArrow(fetch_records, schema)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, and add that record's ``original_page_id``.

    The values are null if the referenced record is missing. To avoid shuffling the payloads, derive
    the columns you need from them first and pass those instead.
    """
    records = stored(records, "warc-records")
    original_values = F.max(F.struct("page_id", *columns)).alias("original")
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = (
        records.where("record_type != 'revisit'")
        .groupBy("record_id")
        .agg(original_values)
    )
    originals = stored(
        originals.join(referenced_ids, "record_id", "left_semi"), "revisited-records"
    )
    # Non-revisit records use their own ID as the join key, which avoids skew on null.
    joined = pack_rows(records, record_id=F.coalesce("refers_to", "record_id")).join(
        originals, "record_id", "left"
    )
    is_revisit = F.col("row.record_type") == "revisit"
    row = F.col("row")
    original = F.col("original")
    resolved = {
        name: F.when(is_revisit, original[name]).otherwise(row[name])
        for name in columns
    }
    return unpack_rows(
        joined, **resolved, original_page_id=F.when(is_revisit, original["page_id"])
    )


def _list_packages(spark: SparkSession, root: Location) -> DataFrame:
    files = scan_tree(spark, root, format="binaryFile", pathGlobFilter="*.{wacz,zip}")
    return files.selectExpr(f"{root.relative_path()} AS name")


def _write_package(
    root: Location, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = (
        Capture(*row)
        for batch in batches
        for block in blocks(batch, "payload")
        for row in _batch_to_tuples(block)
    )
    first_capture = next(captures, None)
    if first_capture is None:
        return
    package = root / f"part-{TaskContext.get().partitionId():05}.wacz"
    resources = []
    n_records = 0
    with package.writer() as stream, zipfile.ZipFile(stream, "w") as archive:

        def write_member(path: str, chunks: Iterable[bytes]) -> None:
            digest = hashlib.sha256()
            with archive.open(path, "w", force_zip64=True) as member:
                for chunk in chunks:
                    digest.update(chunk)
                    member.write(chunk)
            name = path.rpartition("/")[2]
            size = archive.getinfo(path).file_size
            resources.append(
                {
                    "name": name,
                    "path": path,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": size,
                }
            )

        for member_index, capture in enumerate(chain([first_capture], captures)):
            name, index_lines = f"data-{member_index:05}.warc.gz", []
            write_member(
                f"archive/{name}",
                _member_records(chain([capture], captures), name, date, index_lines),
            )
            write_member(
                f"indexes/index-{member_index:05}.cdxj",
                ["".join(sorted(index_lines)).encode()],
            )
            n_records += len(index_lines)
        write_member(
            "pages/pages.jsonl",
            [b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'],
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(manifest, indent=2))
    yield pa.record_batch({"records": [n_records]})


def _member_records(
    captures: Iterator[Capture], name: str, date: str, index_lines: list[str]
) -> Iterator[bytes]:
    """Yield records until the member reaches ``MEMBER_BYTES``, appending their CDXJ lines to ``index_lines``."""
    offset = 0
    for capture in captures:
        record = capture.record(date)
        index_lines.append(capture.index_line(date, name, offset, len(record)))
        yield record
        offset += len(record)
        if offset >= MEMBER_BYTES:
            return


@contextmanager
def _open_package(package: Location) -> Iterator[pa.NativeFile]:
    try:
        with package.reader() as file:
            yield file
    except (ValueError, KeyError, EOFError, zlib.error) as error:
        raise ValueError(
            f"The package {package.uri} cannot be read: {error}"
        ) from error


def _iter_index_entries(package: Location) -> Iterator[tuple]:
    with _open_package(package) as file:
        members = read_central_directory(file)
        warcs = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        indexes = [member for member in members if member.name.endswith(_INDEX_ENDINGS)]
        if any(member.method != STORED for member in warcs):
            raise ValueError(
                "a WARC member is compressed as a whole, so its records have no byte ranges"
            )
        if warcs and not indexes:
            raise ValueError("it has no index")
        warc_ranges = {
            member.name.removeprefix("archive/"): (
                member.data_offset(file),
                member.size,
            )
            for member in warcs
        }
        for index in indexes:
            chunks = (
                _decompress_gzip(index.chunks(file))
                if index.name.endswith(".gz")
                else index.chunks(file)
            )
            for url, timestamp, name, offset, length in filter(
                None, map(parse_index_line, _iter_lines(chunks))
            ):
                start, size = warc_ranges.get(name.removeprefix("archive/"), (0, 0))
                if not 0 <= offset < offset + length <= size:
                    raise ValueError(f"the index points outside of {name}")
                yield package.uri, url, timestamp, start + offset, length


def _decompress_gzip(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a gzip stream, which may consist of multiple members."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the bytes of sorted ``(offset, length)`` ranges, coalescing nearby ranges into a single read."""
    first = 0
    for last, (offset, length) in enumerate(ranges):
        if last + 1 == len(ranges) or ranges[last + 1][0] > offset + length + GAP_BYTES:
            start = ranges[first][0]
            data = file.read_at(offset + length - start, start)
            yield from (
                data[begin - start : begin - start + size]
                for begin, size in ranges[first : last + 1]
            )
            first = last + 1


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, rows_at_once: int
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, rows_at_once)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )

"""Spillable buffers for rows that a task must re-read or pass to another task without holding them all in memory."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa

from redloom.sources.storage import Location

# Batches stay in memory up to this total size and spill to a file beyond it.
MAX_BUFFER_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Spool:
    """One or more record batches totaling ``n_rows`` rows, stored in memory or in Arrow IPC files."""

    n_rows: int
    held: Sequence[pa.RecordBatch] = ()
    files: Sequence[Location] = ()

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> "Spool":
        """Collect batches into an in-memory spool. An existing spool is returned unchanged."""
        if isinstance(batches, cls):
            return batches
        buffered_batches = list(batches)
        return cls(sum(map(len, buffered_batches)), buffered_batches)

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        return chain(self.held, self._stored())

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of the batches."""
        return next(iter(self)).schema

    def column(self, index: int) -> Iterator[pa.Array]:
        """Iterate over one column batch by batch, without reading the other columns."""
        return chain(
            (batch[index] for batch in self.held),
            (batch[0] for batch in self._stored([index])),
        )

    def _stored(
        self, column_indices: list[int] | None = None
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(
            included_fields=column_indices, use_threads=False
        )
        for file in self.files:
            with file.reader() as stream:
                reader = pa.ipc.open_file(stream, options=options)
                yield from map(reader.get_batch, range(reader.num_record_batches))


def write_spool_file(file: Location, batches: Iterator[pa.RecordBatch]) -> int:
    """Write one or more batches to an Arrow IPC file that a ``Spool`` can read, and return the row count."""
    first_batch = next(batches)
    n_rows = 0
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with file.writer() as stream, pa.ipc.new_file(
        stream, first_batch.schema, options=options
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_rows += len(batch)
    return n_rows


@contextmanager
def spooled(batches: Iterator[pa.RecordBatch], scratch: Location) -> Iterator[Spool]:
    """Yield the batches as a spool. Large inputs spill to a file under ``scratch`` that is deleted on exit."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > MAX_BUFFER_BYTES:
            with scratch.temporary_folder() as temp_folder:
                spill_file = temp_folder / "rows.arrow"
                yield Spool(
                    write_spool_file(spill_file, chain(buffered_batches, batches)),
                    files=[spill_file],
                )
            return
    yield Spool.of(buffered_batches)

"""Persistence for estimators, models and other stages, standalone or in a Spark ML pipeline. No code is serialized.

A stage is saved as an *archive*: a single ZIP file of JSON, NumPy and Parquet members, written atomically.
Tables that may be too large for one machine are written by the executors to the sibling directory ``<file>.tables``.
In the Spark ML format, a stage is a directory containing Spark's ``metadata`` and an archive named ``stage``.
"""

import hashlib
import io
import json
import uuid
import zipfile
from abc import abstractmethod
from dataclasses import dataclass, field
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from redloom.sources.storage import Location, resolve_location

State = dict[str, np.ndarray | pa.Table]

STAGE_ARCHIVE_NAME = "stage"

_DESCRIPTION = "model.json"
_TABLES = "tables.json"


@dataclass(frozen=True)
class Archive:
    """The serializable contents of a stage: JSON metadata, in-memory state and distributed tables."""

    description: dict[str, Any]
    state: State = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def fingerprint(self) -> str:
        """Hash the description and state. Tables are not hashed, so a stage keeps an identifier for them in its state."""
        digest = hashlib.sha256()
        for name, content in self._members().items():
            digest.update(name.encode() + content)
        return digest.hexdigest()

    def write(self, file: Location) -> None:
        """Write or overwrite the archive. Tables go to new directories, so jobs reading the old ones are unaffected."""
        table_dirs = {name: f"{name}-{uuid.uuid4().hex}" for name in self.tables}
        for name, df in self.tables.items():
            df.write.parquet(
                f"{file.uri}.tables/{table_dirs[name]}", compression="zstd"
            )
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, content in (
                self._members() | {_TABLES: json.dumps(table_dirs)}
            ).items():
                archive.writestr(name, content)
        file.write_bytes(buffer.getvalue())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read an archive from a file or a Spark ML stage directory. Its tables are loaded lazily as DataFrames."""
        location = resolve_location(spark, path)
        file = location / STAGE_ARCHIVE_NAME if location.is_folder() else location
        if not file.is_file():
            raise FileNotFoundError(f"There is no model at {path}")
        try:
            with zipfile.ZipFile(io.BytesIO(file.read_bytes())) as archive:
                members = {
                    name: io.BytesIO(archive.read(name)) for name in archive.namelist()
                }
            description = json.load(members.pop(_DESCRIPTION))
        except (zipfile.BadZipFile, KeyError) as error:
            raise ValueError(f"{path} is not a saved model") from error
        table_dirs = json.load(members.pop(_TABLES)) if _TABLES in members else {}
        readers = {"npy": np.load, "parquet": pq.read_table}
        state = {
            name.rpartition(".")[0]: readers[name.rpartition(".")[2]](members[name])
            for name in members
        }
        tables = {
            name: spark.read.parquet(f"{file.uri}.tables/{table_dir}")
            for name, table_dir in table_dirs.items()
        }
        return cls(description, state, tables)

    def _members(self) -> dict[str, bytes]:
        members = {
            _DESCRIPTION: json.dumps(
                self.description, indent=2, sort_keys=True
            ).encode()
        }
        for name, value in sorted(self.state.items()):
            buffer = io.BytesIO()
            if isinstance(value, pa.Table):
                pq.write_table(value, buffer, store_schema=False)
                members[f"{name}.parquet"] = buffer.getvalue()
            else:
                np.save(buffer, np.asarray(value, order="C"), allow_pickle=False)
                members[f"{name}.npy"] = buffer.getvalue()
        return members


class Archivable(MLWritable, MLReadable):
    """A Spark ML stage that can be saved standalone or as part of a ``Pipeline`` or ``PipelineModel``."""

    @abstractmethod
    def archive(self) -> Archive:
        """Return an archive with everything needed to restore the stage."""

    @classmethod
    @abstractmethod
    def from_archive(cls, archive: Archive) -> Self:
        """Restore a stage from its archive."""

    def save(self, path: str) -> None:
        """Save the stage as an archive, overwriting any existing one. Use ``write().save`` for the Spark ML format."""
        self.archive().write(resolve_location(SparkSession.active(), path))

    def write(self) -> MLWriter:
        return _ArchiveWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ArchiveReader(cls)


class _ArchiveWriter(MLWriter):
    def __init__(self, stage: Archivable):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        self._stage.archive().write(
            resolve_location(self.sparkSession, path) / STAGE_ARCHIVE_NAME
        )


class _ArchiveReader(MLReader):
    def __init__(self, stage_type: type[Archivable]):
        super().__init__()
        self._stage_type = stage_type

    def load(self, path: str) -> Archivable:
        stage = self._stage_type.from_archive(Archive.read(self.sparkSession, path))
        if resolve_location(self.sparkSession, path).is_folder():
            stage._resetUid(
                DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"]
            )
        return stage

"""Persist models as directories, so they can be fitted once and reused on any corpus. Only data is stored, no code."""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def save_model_parts(spark: SparkSession, path: str, parts: Mapping[str, Any]) -> None:
    """Save DataFrames, arrays and JSON values to a new directory. Executors write the tables; the manifest goes last."""
    manifest = []
    for name, part in parts.items():
        if isinstance(part, DataFrame):
            part.write.parquet(f"{path}/tables/{name}", compression="zstd")
            manifest.append((name, "table", b""))
        elif isinstance(part, np.ndarray):
            np.save(buffer := io.BytesIO(), part, allow_pickle=False)
            manifest.append((name, "array", buffer.getvalue()))
        else:
            manifest.append((name, "value", json.dumps(part).encode()))
    spark.createDataFrame(
        manifest, "name string, kind string, content binary"
    ).coalesce(1).write.parquet(f"{path}/parts")


def load_model_parts(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the parts written by ``save_model_parts``. Tables are read lazily from ``path``."""
    readers = {
        "table": lambda part: spark.read.parquet(f"{path}/tables/{part.name}"),
        "array": lambda part: np.load(io.BytesIO(part.content)),
        "value": lambda part: json.loads(part.content),
    }
    return {
        part.name: readers[part.kind](part)
        for part in spark.read.parquet(f"{path}/parts").collect()
    }

"""Save and load a fitted model's small arrays on any Spark-accessible file system."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tallymart.sources.files import Folder

_FILE = "model.npz"


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write ``model.npz``, which finalizes a saved model. An existing file is never overwritten."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Folder(spark, path).write_bytes(_FILE, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(Folder(spark, path).read_bytes(_FILE))))

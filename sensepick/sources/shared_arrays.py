"""Read-only arrays shared by all Python workers on an executor."""

import os
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Up to this size, per-worker copies are cheap enough that memory-mapped files are not worthwhile.
MAX_COPIED_BYTES = 8 << 20


def share(
    spark: SparkSession, arrays: Sequence[np.ndarray]
) -> Callable[[], Sequence[np.ndarray]]:
    """Distribute arrays to the executors and return a function that loads them inside a task.

    Each Python worker unpickles its own copy of a broadcast variable, and an executor can have
    several workers per core. Large arrays are therefore sent once per executor, as files that
    the workers memory-map. Spark deletes these files when the application ends.
    """
    if sum(array.nbytes for array in arrays) <= MAX_COPIED_BYTES:
        broadcast_arrays = spark.sparkContext.broadcast(arrays)
        return lambda: broadcast_arrays.value
    file_names = [f"array-{uuid.uuid4().hex}.npy" for _ in arrays]
    for name, array in zip(file_names, arrays):
        path = os.path.join(SparkFiles.getRootDirectory(), name)
        np.save(path, array)
        spark.sparkContext.addFile(path)
    return lambda: [
        np.asarray(np.load(SparkFiles.get(name), mmap_mode="r")) for name in file_names
    ]

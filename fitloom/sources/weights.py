"""Network weights stored as one row per tensor: its name, shape and values flattened in row-major order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TENSOR_VALUES = 64 << 20


def read_tensors(df: DataFrame, names: Iterable[str]) -> dict[str, np.ndarray]:
    """Collect the named tensors. Raise ``ValueError`` if one is missing, too large or does not match its shape."""
    names = list(names)
    bounded_weights = F.when(F.size("weights") <= MAX_TENSOR_VALUES, F.col("weights"))
    selected_df = df.filter(F.col("tensor_name").isin(names)).select(
        "tensor_name", "shape", bounded_weights
    )
    tensors = {}
    for name, shape, weights in zip(
        *selected_df.limit(len(names) + 1).toArrow().columns, strict=True
    ):
        name, shape = name.as_py(), shape.as_py()
        if name in tensors:
            raise ValueError(f"Tensor {name} is stored twice.")
        if not weights.is_valid or weights.values.null_count:
            raise ValueError(
                f"Tensor {name} has missing values or more than {MAX_TENSOR_VALUES:,} of them."
            )
        if not shape or None in shape or math.prod(shape) != len(weights.values):
            raise ValueError(
                f"Tensor {name} has {len(weights.values):,} values, which do not fill the shape {shape}."
            )
        tensors[name] = weights.values.to_numpy().reshape(shape)
    if missing_names := [name for name in names if name not in tensors]:
        raise ValueError(
            f"The stored weights lack the tensor(s) {', '.join(missing_names)}."
        )
    return tensors


def tensors_to_df(spark: SparkSession, tensors: Mapping[str, np.ndarray]) -> DataFrame:
    """Convert tensors to a DataFrame with columns ``tensor_name``, ``shape`` and ``weights``."""
    offsets = np.cumsum(
        [0, *(tensor.size for tensor in tensors.values())], dtype=np.int32
    )
    columns = {
        "tensor_name": list(tensors),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "weights": pa.ListArray.from_arrays(
            offsets, np.concatenate(list(tensors.values()), None, dtype=np.float32)
        ),
    }
    return spark.createDataFrame(pa.table(columns))

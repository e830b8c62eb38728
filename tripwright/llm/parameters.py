"""Persist fitted model parameters as Parquet tables for reuse on later crawls.

Each table has one row per array, with its ``name`` and its ``values`` serialized in NumPy's ``.npy``
format. Pickling is disabled, so loading a model cannot execute arbitrary code.
"""

import io
from collections.abc import Mapping
from dataclasses import fields
from typing import Self, get_type_hints

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

# Maps each field type to the function that converts a stored array back to that type.
_DESERIALIZERS = {
    np.ndarray: np.asarray,
    pd.Index: pd.Index,
    int: int,
    float: float,
    tuple[str, ...]: lambda names: tuple(names.tolist()),
}


def write_arrays(
    spark: SparkSession, path: str, named_arrays: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays to a new Parquet directory. The arrays must be bounded in size."""
    payloads = []
    for values in named_arrays.values():
        buffer = io.BytesIO()
        np.save(buffer, values, allow_pickle=False)
        payloads.append(buffer.getvalue())
    spark.createDataFrame(
        pa.table({"name": list(named_arrays), "values": payloads})
    ).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by `write_arrays`, keyed by name."""
    rows = spark.read.schema("name string, values binary").parquet(path).collect()
    return {
        name: np.load(io.BytesIO(payload), allow_pickle=False) for name, payload in rows
    }


class Parameters:
    """Mixin that adds Parquet persistence to a dataclass of arrays and scalars."""

    def store(self, spark: SparkSession, path: str) -> None:
        """Write all fields to a new directory."""
        write_arrays(
            spark,
            path,
            {field.name: getattr(self, field.name) for field in fields(self)},
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved instance. Raise ``ValueError`` if the stored names do not match the class's fields."""
        named_arrays = read_arrays(spark, path)
        field_types = get_type_hints(cls)
        if named_arrays.keys() != field_types.keys():
            raise ValueError(f"{path} holds no {cls.__name__}")
        return cls(
            **{
                name: _DESERIALIZERS[field_types[name]](values)
                for name, values in named_arrays.items()
            }
        )

"""Serialize the attributes of models and stages so that another session can load them.

DataFrames are written as Parquet and everything else as one JSON document. Nothing is pickled. Classes
are saved by qualified name, so they must be importable at load time. Only load from folders you trust.
"""

from __future__ import annotations

import functools
import json
import pkgutil
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.workspace import run_concurrently

_COLLECTION_TYPES = {"list": list, "tuple": tuple, "set": set, "frozenset": frozenset}
_TEMPORAL_TYPES = {"datetime": datetime, "date": date}


def class_name(cls: type) -> str:
    if "<locals>" in cls.__qualname__:
        raise TypeError(
            f"{cls.__name__} could not be loaded again. Define it at the top level of a module."
        )
    return f"{cls.__module__}:{cls.__qualname__}"


def _encode_value(value: Any, name: str, tables: list[DataFrame]) -> Any:
    """Convert `value` to a JSON-serializable form. DataFrames are appended to `tables` and referenced by index."""
    type_name = type(value).__name__
    if isinstance(value, np.generic):
        return _encode_value(value.item(), name, tables)
    if value is None or isinstance(value, bool | int | float | str):
        return value
    if isinstance(value, DataFrame):
        tables.append(value)
        return ["table", len(tables) - 1, value.schema.jsonValue()]
    if isinstance(value, np.ndarray) and value.dtype.kind in "biufU":
        return ["array", value.tolist(), value.dtype.str]
    if isinstance(value, Mapping):
        return [
            "dict",
            [
                [
                    _encode_value(key, name, tables),
                    _encode_value(value[key], str(key), tables),
                ]
                for key in value
            ],
        ]
    if type(value) in _COLLECTION_TYPES.values():
        return [type_name, [_encode_value(item, name, tables) for item in value]]
    if type(value) in _TEMPORAL_TYPES.values():
        return [type_name, value.isoformat()]
    if is_dataclass(type(value)):
        init_kwargs = {
            field.name: getattr(value, field.name)
            for field in fields(value)
            if field.init
        }
        return [
            "dataclass",
            class_name(type(value)),
            _encode_value(init_kwargs, name, tables),
        ]
    raise TypeError(
        f"{name} is a {type_name}. Only tables, arrays, dataclasses and plain values can be saved."
    )


def _decoded(encoded: Any, spark: SparkSession, folder: str) -> Any:
    decode = functools.partial(_decoded, spark=spark, folder=folder)
    match encoded:
        case ["table", index, schema]:
            return spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/table-{index}"
            )
        case ["array", values, dtype]:
            return np.array(values, dtype)
        case ["dict", items]:
            return {decode(key): decode(value) for key, value in items}
        case [type_name, items] if type_name in _COLLECTION_TYPES:
            return _COLLECTION_TYPES[type_name](map(decode, items))
        case [type_name, iso_string] if type_name in _TEMPORAL_TYPES:
            return _TEMPORAL_TYPES[type_name].fromisoformat(iso_string)
        case ["dataclass", name, init_kwargs] if is_dataclass(
            cls := pkgutil.resolve_name(name)
        ):
            return cls(**decode(init_kwargs))
        case list():
            raise ValueError(
                f"{folder} holds something that cannot be loaded: {encoded[:2]}"
            )
    return encoded


def save_values(
    spark: SparkSession, values: Mapping[str, Any], folder: str
) -> dict[str, Any]:
    """Write named values to `folder`, which must not already contain any, and return them as `load_values` would."""
    tables: list[DataFrame] = []
    encoded = _encode_value(values, "", tables)
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(encoded)))
    json_df.write.text(f"{folder}/values")
    if writes := [
        functools.partial(table.write.parquet, f"{folder}/table-{index}")
        for index, table in enumerate(tables)
    ]:
        run_concurrently(spark, *writes)
    return _decoded(encoded, spark, folder)


def load_values(spark: SparkSession, folder: str) -> dict[str, Any]:
    return _decoded(
        json.loads(spark.read.text(f"{folder}/values").first()[0]), spark, folder
    )

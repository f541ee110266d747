"""Nested values (lists, maps, objects) as compact JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_nested(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ArrayType, T.MapType, T.StructType))


def _sorted_maps(col: Column, data_type: T.DataType) -> Column:
    """Rebuild maps (at any depth) with their entries sorted by key, so equal maps print equally."""
    if isinstance(data_type, T.MapType):
        m = col
        if is_nested(data_type.valueType):
            m = F.transform_values(col, lambda k, v: _sorted_maps(v, data_type.valueType))
        return F.map_from_entries(F.array_sort(F.map_entries(m)))
    if isinstance(data_type, T.ArrayType) and is_nested(data_type.elementType):
        return F.transform(col, lambda e: _sorted_maps(e, data_type.elementType))
    if isinstance(data_type, T.StructType) and any(is_nested(f.dataType) for f in data_type.fields):
        return F.struct(*[_sorted_maps(col.getField(f.name), f.dataType).alias(f.name)
                          for f in data_type.fields])
    return col


def to_json_text(c, data_type: T.DataType) -> Column:
    """Compact JSON text of a nested value; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_json(_sorted_maps(col, data_type))

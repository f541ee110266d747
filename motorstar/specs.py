"""Declarative specs: everything dataset-specific is data, not code."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class CleanRules:
    """Rules applied after generic cleaning.

    ``uppercase`` columns are upper-cased and stripped, ``numeric`` columns read
    as numbers, and rows whose ``non_negative`` columns are negative are
    dropped (nulls kept).  Columns the dataset lacks are skipped.
    """
    name: str = "generic"
    uppercase: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()


@dataclass(frozen=True)
class PrepareSpec:
    """How a cleaned dataset becomes a modelling input.

    ``rename`` maps old to new names (absent names ignored); ``keep`` lists the
    output columns in order (absent ones skipped, unless ``required``);
    ``keys`` are normalized join keys; ``numeric`` read as numbers;
    ``fill_zero`` numeric columns default to 0.
    """
    rename: dict[str, str] = field(default_factory=dict)
    keep: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    fill_zero: tuple[str, ...] = ()
    required: tuple[str, ...] = ()


@dataclass(frozen=True)
class DimensionSpec:
    """A shared dimension: distinct natural keys numbered densely in key order.

    ``required`` columns must be non-null for a tuple to enter the dimension;
    the others may be null and then match null on lookup.
    """
    name: str
    key: str
    columns: tuple[str, ...]
    required: tuple[str, ...]


@dataclass(frozen=True)
class Measure:
    """One named aggregate of a fact: ``count`` (non-null), ``sum`` (all-null is 0) or ``mean``."""
    name: str
    column: str
    how: str


@dataclass(frozen=True)
class FactSpec:
    """An aggregated fact: lookups of dimension keys, a grain and measures."""
    name: str
    key: str
    dimensions: tuple[DimensionSpec, ...]
    attributes: tuple[str, ...]
    measures: tuple[Measure, ...]

    @property
    def grain(self) -> tuple[str, ...]:
        return tuple(d.key for d in self.dimensions) + self.attributes


@dataclass(frozen=True)
class SourceSpec:
    """One catalog entry: where a source lives and how to read it."""
    source_key: str
    type: str
    url: str
    output_name: str
    source_name: str | None = None
    provider: str | None = None
    source_file: str | None = None
    inner_file: str | None = None
    source_format: str | None = None
    description: str | None = None
    delimiter: str | None = None
    has_header: bool | None = None
    encoding: str | None = None
    json_record_path: str | None = None
    rules: str | None = None
    row_tag: str | None = None
    schema: T.StructType | None = None
    expected_fields: int | None = None

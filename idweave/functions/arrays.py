"""Array column helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str] = ()) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order. Null counts as false."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def null_if_empty(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(F.size(items) > 0, items)

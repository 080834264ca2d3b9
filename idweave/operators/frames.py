"""Helpers for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_to_keys(keys_df: DataFrame, aggregated_df: DataFrame) -> DataFrame:
    """Filter aggregated rows to the keys in ``keys_df``, which must be distinct.

    Uses an inner join because Catalyst would push a semi join below the aggregation, where the
    data is still skewed.
    """
    return aggregated_df.join(keys_df, keys_df.columns)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, Catalyst inlines an expression into every downstream filter and lambda
    that uses it. It never inlines the output of a generator, even one that yields a single row.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))

"""Helpers for embedding small Python values as literals in a query plan."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def map_values(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def array_literal(json_items: Sequence[str], item_type: DataType) -> Column:
    """Build a constant array from JSON-encoded items, using one literal in the plan instead of one per item."""
    return F.from_json(F.lit("[" + ",".join(json_items) + "]"), ArrayType(item_type))

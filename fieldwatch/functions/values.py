"""General-purpose column expressions for any data type."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts that keeps its data type even when empty."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def digest(*columns: ColumnOrName) -> Column:
    """Hash the columns with SHA-256, so comparing wide rows shuffles only 32 bytes per row.

    Unlike Spark's `hash`, it distinguishes null from empty and depends on which column has a value.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256))

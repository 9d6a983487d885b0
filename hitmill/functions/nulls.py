"""Null-check predicates."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))

"""Computing an expression once where it is used several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    Inside the elements of an array Spark evaluates an expression anew wherever it stands.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))

"""Text normalization for grouping values that differ only in form.

Spark has no Unicode normalization function, so NFC and case folding run in
an Arrow-batched pandas UDF: Python's ``unicodedata`` does the per-value work,
Spark moves and groups the rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python workers need not have this package installed: ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize_text(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().casefold()


@F.pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(_normalize_text, na_action="ignore")


def normalized(text: Column) -> Column:
    """Unicode NFC, leading and trailing white space removed, then case-folded."""
    return _normalize_series(text)

"""Single-line CSV records, parsed the way Python's ``csv`` module reads them.

Summary files are sometimes read one physical line at a time, so a quoted
field holding a newline is cut into fragments.  Each line is parsed alone with
Python's ``csv`` reader (an Arrow-batched pandas UDF); a line the reader
rejects yields no fields.
"""

from __future__ import annotations

import csv

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.session import ship_library


def csv_fields(line: str | None) -> list[str] | None:
    """Fields of one line parsed alone as CSV, or None when the reader rejects it."""
    if line is None:
        return None
    try:
        return next(csv.reader([line]), [])
    except csv.Error:
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fields(lines: pd.Series) -> pd.Series:
    return pd.Series([csv_fields(None if v is None else str(v)) for v in lines])


def line_fields(c) -> Column:
    """``array<string>`` of the CSV fields of each line."""
    ship_library()
    return _fields(F.col(c) if isinstance(c, str) else c)

"""Lenient numeric typing of text result columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A plain decimal number, optionally signed, with surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Text columns holding at least one decimal number become DOUBLE.

    Values that parse keep their number; all other values of such a column
    become null. Columns with no parsing value stay text. One aggregate pass
    decides the columns; the conversion is a plain projection, so row count
    and row order are unchanged.
    """
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_columns:
        return df
    flags = df.agg(*[F.count_if(F.col(c).rlike(DECIMAL_PATTERN)).alias(c) for c in text_columns]).first()
    numeric = {c for c in text_columns if flags[c] > 0}
    return df.select([
        F.when(F.col(c).rlike(DECIMAL_PATTERN), F.trim(F.col(c)).cast("double")).alias(c)
        if c in numeric else F.col(c)
        for c in df.columns])

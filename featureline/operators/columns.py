"""Column-level helpers: dropping helper columns, ML vectors and their elements."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: tuple[str, ...] = (), containing: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns listed by name and any column whose name contains one of ``containing``
    (for example helper suffixes such as ``_vec``)."""
    doomed = [c for c in df.columns if c in names or any(part in c for part in containing)]
    return df.drop(*doomed)


def assemble(df: DataFrame, cols: list[str], output: str, handle_invalid: str = "keep") -> DataFrame:
    """Pack numeric columns into one ML vector column (nulls become NaN with "keep")."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid=handle_invalid).transform(df)


def vector_element(col: str | Column, index: int, dtype: str = "double") -> Column:
    """Element ``index`` of an ML vector column, cast to ``dtype`` ("float" narrows to 32 bits)."""
    c = F.col(col) if isinstance(col, str) else col
    return vector_to_array(c)[index].cast(dtype)

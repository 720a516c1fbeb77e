"""Validation and cleaning of labelled training tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.spec import FEATURES, REQUIRED_COLUMNS, TRAINING_COLUMNS


class MissingColumnsError(ValueError):
    """A table lacks required columns; ``missing`` lists them in required order."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def missing_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``: exact, case-sensitive, in required order.

    Works on the schema alone, so no data is read.
    """
    present = set(columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` naming every missing column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def present(column: Column, data_type: T.DataType) -> Column:
    """True when the value is neither null nor (for floating types) NaN."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return column.isNotNull() & ~F.isnan(column)
    return column.isNotNull()


def complete(df: DataFrame, columns: Iterable[str] = TRAINING_COLUMNS) -> Column:
    """Predicate: every listed column is present (infinities count as present)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for name in columns:
        cond = cond & present(F.col(name), types[name])
    return cond


def drop_incomplete(df: DataFrame, columns: Iterable[str] = TRAINING_COLUMNS) -> DataFrame:
    """Keep rows with no null or NaN in ``columns``; repeated records stay."""
    return df.where(complete(df, columns))


def clean_labelled(df: DataFrame) -> DataFrame:
    """Validate the columns, then drop incomplete rows: the training input."""
    return drop_incomplete(require_columns(df))


def feature_array(names: Iterable[str] = FEATURES) -> Column:
    """The model features as one ordered ``array<double>``."""
    return F.array(*[F.col(n).cast("double") for n in names])


def assert_assemblable(df: DataFrame, names: Iterable[str] = FEATURES) -> Column:
    """Feature array that fails the job on a null or NaN value instead of passing it on."""
    arr = feature_array(names)
    bad = F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    return F.when(bad, F.raise_error(F.lit("null or NaN feature value reaches assembly"))).otherwise(arr)


def missing_columns_report(spark, tables: dict, required: Iterable[str] = REQUIRED_COLUMNS):
    """(variant, position, name) for every required column each named table lacks.

    Uses the tables' schemas only, so no data is read; ``position`` is the
    1-based place of the name in the required order.
    """
    order = list(required)
    rows = [
        (variant, order.index(name) + 1, name)
        for variant, df in tables.items()
        for name in missing_columns(df.columns, order)
    ]
    return spark.createDataFrame(rows, "variant string, position int, name string")

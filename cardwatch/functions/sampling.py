"""Normal tail probabilities."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _two_sided_normal_p(z: pd.Series) -> pd.Series:
    values = z.to_numpy(dtype="float64")
    return pd.Series([math.erfc(abs(v) / math.sqrt(2.0)) if not math.isnan(v) else float("nan") for v in values])


def two_sided_normal_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; null stays null."""
    p = F.pandas_udf(_two_sided_normal_p, "double")(F.coalesce(z.cast("double"), F.lit(float("nan"))))
    return F.when(z.isNotNull(), p)

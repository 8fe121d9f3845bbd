"""Checks on saved filter states."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@pandas_udf("double")
def min_eigenvalue(cov: pd.Series) -> pd.Series:
    """Smallest eigenvalue of the symmetric part of each 25-value row-major matrix.

    Arrow-batched: one ``eigvalsh`` call per batch; rows that are not 25
    finite values give null.
    """
    out = np.full(len(cov), np.nan)
    mats = [None if v is None else np.asarray(v, dtype=np.float64) for v in cov]
    ok = np.array([m is not None and m.size == 25 and bool(np.all(np.isfinite(m))) for m in mats], dtype=bool)
    if ok.any():
        m = np.stack([v for v, good in zip(mats, ok) if good]).reshape(-1, 5, 5)
        sym = (m + np.swapaxes(m, 1, 2)) / 2.0
        out[ok] = np.linalg.eigvalsh(sym)[:, 0]
    return pd.Series(np.where(ok, out, None), dtype="object").astype("float64")


def health_check(states: DataFrame) -> DataFrame:
    """Add ``x_len``, ``cov_len``, ``finite``, ``max_asymmetry``, ``min_eigenvalue``, ``positive_definite``.

    The last three are null unless the covariance has 25 finite values.
    """
    both = F.concat(F.col("x"), F.col("cov"))
    finite = F.forall(both, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), F.lit(False)))
    good = (F.size("cov") == 25) & F.col("finite")
    pairs = [(i, j) for i in range(5) for j in range(i + 1, 5)]
    asym = F.greatest(*[F.abs(F.get("cov", i * 5 + j) - F.get("cov", j * 5 + i)) for i, j in pairs])
    return (
        states.withColumn("x_len", F.size("x"))
        .withColumn("cov_len", F.size("cov"))
        .withColumn("finite", finite)
        .withColumn("max_asymmetry", F.when(good, asym))
        .withColumn("min_eigenvalue", F.when(good, min_eigenvalue(F.col("cov"))))
        .withColumn("positive_definite", F.when(good, F.col("min_eigenvalue") > 0))
    )

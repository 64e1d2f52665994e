"""Weather sensitivity of demand: least-squares fit of daily trips on the weather."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTORS = ("avg_wind", "precipitation", "max_temp")
TERMS = ("intercept",) + PREDICTORS
# Fewest days needed for a fit.
MIN_DAYS = 5
# Relative singular-value cut-off below which the predictors count as collinear.
RANK_TOLERANCE = 1e-9


def weather_demand_model(daily_weather: DataFrame) -> DataFrame:
    """Per provider: OLS coefficients of ``count`` on wind, precipitation and temperature.

    Spark sums the normal equations (X'X and X'y) per provider in one aggregate, so
    the work grows with the days while each solve is a 4 x 4 system.
    """
    # Defined here so that it travels to the Python workers by value.
    def _solve(stats: pd.DataFrame) -> pd.DataFrame:
        out = []
        k = len(TERMS)
        for _, row in stats.iterrows():
            n = int(row["n"])
            if n < MIN_DAYS:
                continue
            xtx = np.array(row["xtx"], dtype=float).reshape(k, k)
            xty = np.array(row["xty"], dtype=float)
            # Centred and scaled, so that units of measure don't decide what counts as collinear.
            mean = xtx[0, 1:] / n
            cov = xtx[1:, 1:] - n * np.outer(mean, mean)
            spread = np.sqrt(np.maximum(np.diag(cov), 0))
            if (spread <= RANK_TOLERANCE * np.sqrt(np.diag(xtx)[1:])).any():
                continue
            scaled = cov / np.outer(spread, spread)
            if np.linalg.svd(scaled, compute_uv=False)[-1] <= RANK_TOLERANCE:
                continue
            slopes = np.linalg.solve(scaled, (xty[1:] - mean * xty[0]) / spread) / spread
            beta = [xty[0] / n - mean @ slopes, *slopes]
            out.extend({"provider": row["provider"], "term": t, "coefficient": float(b)} for t, b in zip(TERMS, beta))
            out.append({"provider": row["provider"], "term": "n_days", "coefficient": float(n)})
        return pd.DataFrame(out, columns=["provider", "term", "coefficient"])

    rows = daily_weather.dropna(subset=list(PREDICTORS) + ["count"])
    x = [F.lit(1.0)] + [F.col(p).cast("double") for p in PREDICTORS]
    y = F.col("count").cast("double")
    stats = rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(a * b) for a in x for b in x]).alias("xtx"),
        F.array(*[F.sum(a * y) for a in x]).alias("xty"),
    )
    return stats.groupBy("provider").applyInPandas(_solve, "provider string, term string, coefficient double")

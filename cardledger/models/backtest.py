"""Rolling-origin backtests of the baseline forecasts that a model has to beat."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.series import card_day_window, price_at_offset


def backtest(
    daily_prices: DataFrame,
    horizons: Sequence[int] = (1, 7, 28),
    lookback_days: int = 14,
    min_prices: int = 7,
) -> DataFrame:
    """Compute the log-price MAE and RMSE of each baseline method at each horizon.

    ``last`` carries the day's price forward, ``mean`` averages the prices of the last
    ``lookback_days``, and ``trend`` extrapolates a least-squares fit to their logarithms.
    """
    lookback_window = card_day_window().rangeBetween(1 - lookback_days, 0)
    x, y = F.col("x"), F.col("y")
    terms = {
        "n": F.lit(1),
        "sx": x,
        "sxx": x * x,
        "sy": y,
        "sxy": x * y,
        "total": F.col("usd"),
    }
    forecast_origins = (
        daily_prices.withColumns(
            {"x": F.unix_date("day").cast("double"), "y": F.log("usd")}
        )
        .select(
            x,
            y,
            *[
                F.sum(term).over(lookback_window).alias(name)
                for name, term in terms.items()
            ],
            *[
                F.log(price_at_offset(horizon)).alias(f"actual_{horizon}")
                for horizon in horizons
            ],
        )
        .filter(F.col("n") >= min_prices)
    )
    n, sx, sxx, sy, sxy, total_usd = map(F.col, terms)
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    errors = {
        (method, horizon): forecast - F.col(f"actual_{horizon}")
        for horizon in horizons
        for method, forecast in {
            "last": y,
            "mean": F.log(total_usd / n),
            "trend": sy / n + slope * (x + horizon - sx / n),
        }.items()
    }
    metric_structs = [
        F.struct(
            F.lit(method).alias("method"),
            F.lit(horizon).alias("horizon_days"),
            F.count(error).alias("n_cases"),
            F.avg(F.abs(error)).alias("log_mae"),
            F.sqrt(F.avg(error * error)).alias("log_rmse"),
        )
        for (method, horizon), error in errors.items()
    ]
    metrics = forecast_origins.agg(F.array(*metric_structs).alias("scores")).select(
        F.inline("scores")
    )
    return metrics.filter(F.col("n_cases") > 0)

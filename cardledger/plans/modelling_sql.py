"""DuckDB reference SQL for the modelling queries that have exact results."""

from cardledger.plans.common_sql import daily

SMOOTHED_PRICE_FORECAST = f"""
WITH RECURSIVE {daily()},
steps AS MATERIALIZED (
    SELECT card_id, day, ln(usd) AS y, row_number() OVER (PARTITION BY card_id ORDER BY day) AS n
    FROM daily
),
smoothed AS (
    SELECT card_id, day, n, y AS level, 0::DOUBLE AS trend FROM steps WHERE n = 1
    UNION ALL
    SELECT b.card_id, b.day, b.n, 0.5 * y + 0.5 * (level + trend),
        0.1 * (0.5 * y + 0.5 * (level + trend) - level) + 0.9 * trend
    FROM smoothed a JOIN steps b ON b.card_id = a.card_id AND b.n = a.n + 1
)
SELECT card_id, max(day) AS last_day, max(n) AS n_days, exp(arg_max(level, n)) AS level_usd,
    exp(arg_max(level + 7 * trend, n)) AS forecast_usd
FROM smoothed GROUP BY card_id
"""


def _join_daily_at_offset(alias: str, offset_days: int) -> str:
    return f"""LEFT JOIN daily {alias}
    ON ({alias}.set_code, {alias}.card_id, {alias}.day) = (t.set_code, t.card_id, t.day + {offset_days})"""


FORECAST_FEATURES = f"""
WITH {daily("set_code")}
SELECT t.set_code, t.card_id, t.day, t.usd, t.usd / a.usd AS ratio_1, t.usd / b.usd AS ratio_7,
    t.usd / c.usd AS ratio_28,
    t.usd / avg(t.usd) OVER (
        PARTITION BY t.set_code, t.card_id ORDER BY t.day RANGE INTERVAL 27 DAY PRECEDING
    ) AS ratio_to_mean,
    exp(avg(ln(t.usd / b.usd)) OVER (PARTITION BY t.set_code, t.day)) AS set_ratio_7,
    d.usd AS target_usd
FROM daily t
{_join_daily_at_offset("a", -1)} {_join_daily_at_offset("b", -7)} {_join_daily_at_offset("c", -28)} {_join_daily_at_offset("d", 7)}
"""

BACKTEST_SIMPLE_FORECASTS = f"""
WITH {daily()},
origins AS (
    SELECT a.card_id, a.day, a.usd, avg(b.usd) AS mean_usd,
        regr_intercept(ln(b.usd), b.day - a.day) AS intercept,
        regr_slope(ln(b.usd), b.day - a.day) AS slope
    FROM daily a JOIN daily b ON a.card_id = b.card_id AND b.day BETWEEN a.day - 13 AND a.day
    GROUP BY a.card_id, a.day, a.usd HAVING count(*) >= 7
),
cases AS (
    SELECT (t.day - o.day)::INTEGER AS horizon_days, t.usd AS actual,
        unnest(['last', 'mean', 'trend']) AS method,
        unnest([o.usd, mean_usd, exp(intercept + slope * (t.day - o.day))]) AS forecast
    FROM origins o JOIN daily t ON o.card_id = t.card_id AND t.day - o.day IN (1, 7, 28)
)
SELECT method, horizon_days, count(*) AS n_cases, avg(abs(ln(forecast / actual))) AS log_mae,
    sqrt(avg(ln(forecast / actual) ** 2)) AS log_rmse
FROM cases GROUP BY ALL
"""

SIMULATE_CARD_TRADES = f"""
WITH RECURSIVE {daily()},
steps AS MATERIALIZED (
    SELECT a.*, a.usd >= 1.2::DOUBLE * b.usd AS rose,
        row_number() OVER (PARTITION BY a.card_id ORDER BY a.day) AS n
    FROM daily a LEFT JOIN daily b ON a.card_id = b.card_id AND b.day = a.day - 7
),
courses AS (
    SELECT a.card_id, a.n + 1 AS bought, b.n, b.usd,
        max(b.usd) OVER (PARTITION BY a.card_id, a.n ORDER BY b.n) AS peak
    FROM steps a JOIN steps b ON a.card_id = b.card_id AND b.n > a.n WHERE a.rose
),
possible AS MATERIALIZED (
    SELECT card_id, bought, min(n + 1) FILTER (usd <= 0.9::DOUBLE * peak) AS sold,
        arg_max(usd, n) AS last_usd
    FROM courses GROUP BY card_id, bought
),
trades AS (
    SELECT card_id, min(bought) AS bought FROM possible GROUP BY card_id
    UNION ALL
    SELECT a.card_id, min(b.bought)
    FROM trades JOIN possible a USING (card_id, bought)
    JOIN possible b ON a.card_id = b.card_id AND b.bought > a.sold
    GROUP BY a.card_id
)
SELECT t.card_id, buy.day AS bought_on, buy.usd AS buy_usd, sale.day AS sold_on,
    coalesce(sale.usd, last_usd) AS end_usd, end_usd / buy_usd AS ratio
FROM trades JOIN possible t USING (card_id, bought)
JOIN steps buy ON buy.card_id = t.card_id AND buy.n = t.bought
LEFT JOIN steps sale ON sale.card_id = t.card_id AND sale.n = t.sold
"""

COLLECTION_VALUE_AT_RISK = f"""
WITH {daily()},
moves AS MATERIALIZED (
    SELECT a.card_id, a.day, a.usd / b.usd AS factor
    FROM daily a JOIN daily b ON a.card_id = b.card_id AND b.day = a.day - 7
),
holdings AS MATERIALIZED (
    SELECT list_id, card_id, quantity * usd AS value
    FROM card_lists JOIN (SELECT card_id, arg_max(usd, day) AS usd FROM daily GROUP BY card_id)
        USING (card_id)
    WHERE quantity > 0
),
totals AS (
    SELECT list_id, sum(value * coalesce(factor, 1)) AS total
    FROM (SELECT * FROM holdings, (SELECT DISTINCT day FROM moves))
    LEFT JOIN moves USING (card_id, day)
    GROUP BY list_id, day
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY total)
        <= ceil(count(*) OVER (PARTITION BY list_id) / 20)
)
SELECT list_id, value_usd, max(total) AS bad_week_usd, avg(total) AS tail_usd
FROM (SELECT list_id, sum(value) AS value_usd FROM holdings GROUP BY list_id)
LEFT JOIN totals USING (list_id)
GROUP BY ALL
"""

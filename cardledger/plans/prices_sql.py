"""DuckDB reference SQL for the price queries."""

from cardledger.plans.audits_sql import CARD_IDENTITY_GROUPS
from cardledger.plans.common_sql import OBSERVED_CTE, RECORDS_CTE, daily, number

CARD_PRICE_SUMMARY = f"""
WITH {daily()}
SELECT card_id, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
    arg_max(usd, day) AS last_usd, min(usd) AS low_usd, max(usd) AS high_usd,
    first(day ORDER BY usd DESC, day) AS high_day, max(1 - usd / peak) AS max_drawdown
FROM (SELECT *, max(usd) OVER (PARTITION BY card_id ORDER BY day) AS peak FROM daily)
GROUP BY card_id
"""

DAILY_PRICE_CHANGES = f"""
WITH {daily()}
SELECT card_id, day, usd, lag(usd) OVER series AS prev_usd,
    (day - lag(day) OVER series)::INTEGER AS gap_days, usd - prev_usd AS change_usd,
    usd / prev_usd AS ratio
FROM daily WINDOW series AS (PARTITION BY card_id ORDER BY day)
"""

FILL_DAILY_PRICES = f"""
WITH {daily()},
grid AS (
    SELECT card_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY card_id
)
SELECT grid.card_id, grid.day, usd, (grid.day - daily.day)::INTEGER AS age_days
FROM grid ASOF JOIN daily ON grid.card_id = daily.card_id AND grid.day >= daily.day
"""

STITCHED_PRICE_HISTORY = f"""
WITH {daily()}
SELECT group_id, day, card_id, usd, count(*) OVER (PARTITION BY group_id, day) AS n_ids
FROM daily
JOIN ({CARD_IDENTITY_GROUPS}) USING (card_id)
JOIN (SELECT card_id, min(day) AS since FROM daily GROUP BY card_id) USING (card_id)
QUALIFY row_number() OVER (PARTITION BY group_id, day ORDER BY since DESC, card_id DESC) = 1
"""

ROLLING_PRICE_STATS = f"""
WITH {daily()},
moves AS (
    SELECT today.*, ln(today.usd / eve.usd) AS log_return
    FROM daily today LEFT JOIN daily eve ON eve.card_id = today.card_id AND eve.day = today.day - 1
)
SELECT a.card_id, a.day, avg(b.usd) FILTER (b.day > a.day - 7) AS mean_7, count(*) AS n_30,
    avg(b.usd) AS mean_30, min(b.usd) AS low_30, max(b.usd) AS high_30,
    if(stddev_samp(log_return) < 1e-9, 0, stddev_samp(log_return)) AS volatility_30
FROM daily a JOIN moves b ON a.card_id = b.card_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.card_id, a.day
"""

TOP_WEEKLY_MOVERS = f"""
WITH {daily()},
moves AS (
    SELECT a.day, a.card_id, b.usd AS old_usd, a.usd, a.usd / b.usd AS ratio
    FROM daily a JOIN daily b ON a.card_id = b.card_id AND b.day = a.day - 7 WHERE b.usd >= 1
),
ranked AS (
    SELECT *, 'up' AS direction,
        row_number() OVER (PARTITION BY day ORDER BY ratio DESC, card_id) AS rank
    FROM moves WHERE ratio > 1
    UNION ALL
    SELECT *, 'down', row_number() OVER (PARTITION BY day ORDER BY ratio, card_id)
    FROM moves WHERE ratio < 1
)
SELECT day, direction, rank::INTEGER AS rank, card_id, old_usd, usd, ratio
FROM ranked WHERE rank <= 20
"""

TOP_CARDS_PER_SET = f"""
WITH {daily("set_code")},
latest AS (SELECT set_code, card_id, arg_max(usd, day) AS usd FROM daily GROUP BY ALL)
SELECT set_code, (row_number() OVER board)::INTEGER AS rank, card_id, usd,
    sum(usd) OVER board / sum(usd) OVER (PARTITION BY set_code) AS cumulative_share
FROM latest WINDOW board AS (PARTITION BY set_code ORDER BY usd DESC, card_id) QUALIFY rank <= 10
"""

CHEAPEST_PRINTING_BY_DAY = f"""
WITH {daily("card_name")}
SELECT card_name, day, count(*) AS n_printings, first(card_id ORDER BY usd, card_id) AS cheapest_id,
    min(usd) AS low_usd, median(usd) AS median_usd, max(usd) AS high_usd
FROM daily GROUP BY card_name, day
"""

SET_PRICE_INDEX = f"""
WITH {daily("set_code")},
days AS (
    SELECT set_code, day, count(*) AS n_cards, sum(usd) AS total_usd,
        lag(day) OVER (PARTITION BY set_code ORDER BY day) AS prev_day
    FROM daily GROUP BY set_code, day
),
links AS (
    SELECT a.set_code, a.day, sum(a.usd) / sum(b.usd) AS link
    FROM days JOIN daily a USING (set_code, day)
    JOIN daily b ON b.set_code = a.set_code AND b.card_id = a.card_id AND b.day = prev_day
    GROUP BY ALL
)
SELECT set_code, day, n_cards, total_usd,
    100 * product(coalesce(link, 1)) OVER (PARTITION BY set_code ORDER BY day) AS price_index
FROM days LEFT JOIN links USING (set_code, day)
"""

RARITY_PRICE_QUANTILES = f"""
WITH {daily("rarity")}
SELECT rarity, day, count(*) AS n_cards, avg(usd) AS mean_usd, quantile_cont(usd, 0.1) AS p10,
    quantile_cont(usd, 0.5) AS p50, quantile_cont(usd, 0.9) AS p90, quantile_cont(usd, 0.99) AS p99
FROM daily GROUP BY rarity, day
"""

REPRINT_PRICE_IMPACT = f"""
WITH {daily("card_name")},
debuts AS (
    SELECT card_name, day, count(*) AS n_new
    FROM (SELECT card_name, min(day) AS day FROM daily GROUP BY card_name, card_id) GROUP BY ALL
)
SELECT e.card_name, e.day, n_new, count(*) AS n_older, exp(avg(ln(b.usd / a.usd))) AS mean_ratio
FROM debuts e
JOIN daily a ON a.card_name = e.card_name AND a.day = e.day - 7
JOIN daily b ON b.card_name = e.card_name AND b.day = e.day + 7 AND b.card_id = a.card_id
GROUP BY ALL
"""

NEW_CARD_PRICE_CURVE = f"""
WITH {daily("rarity")},
series AS (
    SELECT rarity, card_id, min(day) AS start, arg_min(usd, day) AS first_usd
    FROM daily GROUP BY rarity, card_id
    QUALIFY start > min(min(day)) OVER () + 7 AND start = min(min(day)) OVER (PARTITION BY card_id)
)
SELECT rarity, (day - start)::INTEGER AS age_days, count(*) AS n_cards,
    median(usd / first_usd) AS median_ratio
FROM daily JOIN series USING (rarity, card_id) GROUP BY ALL
"""

PRICE_AS_OF = f"""
WITH {OBSERVED_CTE}
SELECT entry_id, max(snapshot_ts) AS priced_at, arg_max(usd, snapshot_ts) AS usd,
    arg_max(usd, snapshot_ts) * quantity AS value_usd
FROM card_lists e LEFT JOIN observed o ON e.card_id = o.card_id AND snapshot_ts <= added_at
GROUP BY entry_id, quantity
"""

LIST_VALUE_BY_WEEK = f"""
WITH {daily()},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
),
sundays AS (SELECT day FROM calendar WHERE isodow(day) = 7),
known AS (
    SELECT card_id, sundays.day, arg_max(usd, daily.day) AS usd
    FROM sundays JOIN daily ON daily.day <= sundays.day GROUP BY ALL
)
SELECT list_id, day, count(*) AS n_entries, count(*) - count(usd) AS n_unpriced,
    coalesce(sum(quantity * usd), 0) AS value_usd
FROM card_lists JOIN sundays ON added_at::DATE <= day LEFT JOIN known USING (card_id, day)
WHERE quantity > 0 GROUP BY ALL
"""

CONVERT_OTHER_QUOTES = f"""
WITH {RECORDS_CTE},
latest AS (
    SELECT run_ts::DATE AS day, id AS card_id, doc -> '$.prices' AS prices
    FROM records WHERE has_text_id
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY run_ts DESC, record_id DESC) = 1
),
kinds AS (
    SELECT day, card_id, unnest(json_keys(prices)) AS kind, unnest(prices ->> '$.*') AS quote
    FROM latest WHERE json_type(prices) = 'OBJECT'
),
quotes AS MATERIALIZED (
    SELECT day, card_id, kind, {number("quote")} AS amount
    FROM kinds WHERE isfinite(amount) AND amount > 0
),
ratios AS (
    SELECT quotes.*, amount / usd AS ratio
    FROM quotes LEFT JOIN (SELECT day, card_id, amount AS usd FROM quotes WHERE kind = 'usd')
        USING (day, card_id)
    WHERE kind <> 'usd'
)
SELECT *, median(ratio) OVER (PARTITION BY day, kind) AS usual_ratio,
    amount / usual_ratio AS implied_usd
FROM ratios
"""

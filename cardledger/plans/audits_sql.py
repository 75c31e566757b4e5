"""DuckDB SQL reference implementations of the audit queries."""

from cardledger.plans.common_sql import LOGGED_CTE, OBSERVED_CTE, RECORDS_CTE, daily

COUNT_ROWS_PER_RUN = f"""
WITH {LOGGED_CTE}
SELECT snapshot_ts, count(*) AS n_rows, count(DISTINCT card_id) AS n_cards,
    count(*) - lag(count(*)) OVER (ORDER BY snapshot_ts) AS row_change
FROM logged GROUP BY snapshot_ts
"""

BROKEN_OFF_RUNS = f"""
WITH runs AS (SELECT *, snapshot_ts::DATE AS day FROM ({COUNT_ROWS_PER_RUN})),
compared AS (
    SELECT *,
        (SELECT max(n_cards) FROM runs WHERE day BETWEEN r.day - 7 AND r.day - 1) AS usual_cards,
        (SELECT max(n_cards) FROM runs WHERE day = r.day) AS best_of_day
    FROM runs r
)
SELECT snapshot_ts, n_cards, usual_cards, n_cards / usual_cards AS share,
    best_of_day / usual_cards >= 0.9 AS made_up
FROM compared WHERE share < 0.9
"""

DUPLICATE_IDS_PER_RUN = f"""
WITH {LOGGED_CTE}
SELECT snapshot_ts, card_id, count(*) AS n_rows,
    count(DISTINCT (card_name, collector_number, set_code, rarity, usd)) AS n_variants,
    min(usd) FILTER (isfinite(usd)) AS low_usd, max(usd) FILTER (isfinite(usd)) AS high_usd
FROM logged WHERE card_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

DAILY_SCHEDULE_AUDIT = f"""
WITH {LOGGED_CTE},
calendar AS (
    SELECT unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT run_ts::DATE AS run_day FROM fetch_runs)
),
runs AS (
    SELECT day, count(run_ts) AS n_runs, count(*) FILTER (run_kind = 'retry') AS n_retries
    FROM calendar LEFT JOIN fetch_runs ON run_ts::DATE = day GROUP BY day
)
SELECT day, n_runs, n_retries, count(DISTINCT stamp) AS n_snapshots, count(stamp) AS n_rows,
    count(DISTINCT card_id) AS n_cards,
    CASE WHEN n_rows > 0 THEN 'logged' WHEN n_runs = 0 THEN 'missed' ELSE 'not_logged' END AS state
FROM runs LEFT JOIN logged USING (day) GROUP BY day, n_runs, n_retries
"""

CARD_PRICE_GAPS = f"""
WITH {OBSERVED_CTE},
calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM observed GROUP BY day),
expected AS (
    SELECT card_id, day, number
    FROM (SELECT card_id, min(day) AS first_day FROM observed GROUP BY card_id)
    JOIN calendar ON day > first_day
),
missing AS (
    SELECT *, number - row_number() OVER (PARTITION BY card_id ORDER BY day) AS island
    FROM expected ANTI JOIN observed USING (card_id, day)
)
SELECT card_id, min(day) AS from_day, max(day) AS to_day, count(*) AS n_days,
    max(day) = (SELECT max(day) FROM calendar) AS still_open
FROM missing GROUP BY card_id, island
"""

PRICE_GLITCHES = f"""
WITH {daily()}
SELECT card_id, day, usd, lag(usd) OVER series AS prev_usd, lead(usd) OVER series AS next_usd,
    CASE WHEN usd >= 4 * prev_usd AND usd >= 4 * next_usd THEN 'high'
        WHEN 4 * usd <= prev_usd AND 4 * usd <= next_usd THEN 'low' END AS kind,
    (prev_usd + next_usd) / 2 AS repaired_usd
FROM daily WINDOW series AS (PARTITION BY card_id ORDER BY day) QUALIFY kind IS NOT NULL
"""

CARD_IDENTITY_GROUPS = f"""
WITH RECURSIVE {LOGGED_CTE},
slots AS (
    SELECT DISTINCT card_id, set_code, collector_number FROM logged WHERE card_id IS NOT NULL
),
links AS (
    SELECT a.card_id AS here, b.card_id AS there
    FROM slots a JOIN slots b USING (set_code, collector_number)
),
reach AS (
    SELECT card_id, card_id AS reached FROM slots
    UNION
    SELECT card_id, there FROM reach JOIN links ON reached = here
)
SELECT card_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach GROUP BY card_id
"""

FEED_CHANGES_BY_DAY = f"""
WITH {RECORDS_CTE},
listed AS (
    SELECT id AS card_id, run_ts::DATE AS day, if(isfinite(usd), usd, NULL) AS usd
    FROM records WHERE has_text_id
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY run_ts DESC, record_id DESC) = 1
),
steps AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM listed GROUP BY day
    QUALIFY prev_day IS NOT NULL
),
earlier AS (SELECT steps.day, card_id, usd FROM steps JOIN listed ON listed.day = prev_day),
later AS (SELECT day, card_id, usd FROM steps JOIN listed USING (day))
SELECT day, card_id, CASE
        WHEN earlier.day IS NULL THEN 'added'
        WHEN later.day IS NULL THEN 'removed'
        WHEN earlier.usd IS NULL AND later.usd IS NOT NULL THEN 'priced'
        WHEN earlier.usd IS NOT NULL AND later.usd IS NULL THEN 'unpriced'
        WHEN earlier.usd <> later.usd THEN 'repriced' END AS change,
    earlier.usd AS old_usd, later.usd AS new_usd
FROM earlier FULL JOIN later USING (day, card_id) WHERE change IS NOT NULL
"""

FEED_SCHEMA_DRIFT = f"""
WITH {RECORDS_CTE},
used AS (
    SELECT run_ts, doc, count(*) OVER (PARTITION BY run_ts) AS n FROM parsed WHERE doc IS NOT NULL
),
paths AS (
    SELECT run_ts, n, key AS path, type FROM used, json_each(doc)
    UNION ALL
    SELECT run_ts, n, 'prices.' || key, type FROM used, json_each(doc, '$.prices')
    WHERE json_type(doc, '$.prices') = 'OBJECT'
),
counts AS (
    SELECT run_ts, path, CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_type,
        count(*) AS n_records, count(*) / max(n) AS share
    FROM paths GROUP BY ALL
)
SELECT *, run_ts = min(run_ts) OVER (PARTITION BY path, json_type) AS is_new FROM counts
"""

PRICE_COVERAGE_TOTALS = """
SELECT ['set_rarity', 'set', 'rarity', 'total'][grouping(set_code, rarity) + 1] AS level,
    set_code, rarity, count(*) AS n_rows, count(prices.usd) AS n_priced,
    count(coalesce(prices.usd_foil, prices.eur)) FILTER (prices.usd IS NULL) AS n_other_only,
    n_priced / n_rows AS priced_share
FROM card_catalog GROUP BY CUBE (set_code, rarity) HAVING n_rows > 0
"""

"""DuckDB SQL equivalents of the streaming queries' results once all input is processed."""

from cardledger.plans.common_sql import (
    LOGGED_CTE,
    OBSERVED_CTE,
    RECORDS_CTE,
    SEARCHES_CTE,
    contains_all_terms,
)
from cardledger.plans.ingestion_sql import INGESTED_FEEDS_CTE

INGEST_FEED_STREAM = f"""
WITH {INGESTED_FEEDS_CTE}
SELECT record_id, "timestamp", name, id, collector_number, "set", rarity, usd
FROM feeds WHERE verdict = 'kept'
"""

STREAM_FEED_ARRIVALS = """
SELECT run_ts, download_uri, count(*) AS n_records, min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at, date_sub('second', run_ts, last_landed_at) AS delay_seconds
FROM feed_records GROUP BY run_ts, download_uri
"""

STREAM_LATEST_PRICES = f"""
WITH {OBSERVED_CTE}
SELECT card_id, max(snapshot_ts) AS priced_at, arg_max(usd, snapshot_ts) AS usd,
    list(snapshot_ts ORDER BY snapshot_ts DESC)[2] AS prev_at,
    list(usd ORDER BY snapshot_ts DESC)[2] AS prev_usd, max(usd) AS high_usd
FROM observed GROUP BY card_id
"""

STREAM_PRICE_ALERTS = f"""
WITH {OBSERVED_CTE}
SELECT card_id, snapshot_ts AS priced_at, usd,
    lag(usd) OVER (PARTITION BY card_id ORDER BY snapshot_ts) AS prev_usd,
    if(usd > prev_usd, 'up', 'down') AS direction
FROM observed WHERE usd > 0 QUALIFY usd >= 2 * prev_usd OR 2 * usd <= prev_usd
"""

STREAM_DAILY_SET_STATS = f"""
WITH {LOGGED_CTE}
SELECT set_code, day, count(*) AS n_quotes, min(usd) AS low_usd, max(usd) AS high_usd,
    coalesce(sum(usd) FILTER (usd > 0), 0) AS total_usd
FROM (SELECT DISTINCT stamp, day, set_code, card_id, usd FROM logged)
WHERE set_code IS NOT NULL AND card_id IS NOT NULL AND isfinite(usd) GROUP BY ALL
"""

STREAM_SEARCH_ERROR_RATES = """
WITH windowed AS (
    SELECT http_status,
        time_bucket(INTERVAL 6 HOUR, asked_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM search_responses)
)
SELECT window_start, count(*) AS n_requests,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors,
    n_errors / n_requests AS error_rate
FROM windowed GROUP BY window_start
"""

STREAM_SAVED_SEARCH_HITS = f"""
WITH {RECORDS_CTE}, {SEARCHES_CTE}
SELECT query_id, id AS card_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
FROM searches JOIN records ON {contains_all_terms("name")}
WHERE has_text_id AND json_type(doc, '$.name') = 'VARCHAR' GROUP BY ALL
"""

INGEST_RUNS_AS_THEY_LAND = f"""
WITH {INGESTED_FEEDS_CTE},
counts AS (
    SELECT run_ts, bool_or(verdict = 'kept') AS priced,
        bool_or(verdict NOT IN ('kept', 'unpriced')) AS faulty
    FROM feeds GROUP BY run_ts
),
states AS (
    SELECT run_ts, CASE
        WHEN (manifest_status BETWEEN 400 AND 599 OR feed_status BETWEEN 400 AND 599) IS NOT FALSE
            OR download_uri IS NULL THEN 'failed'
        WHEN priced IS NULL THEN 'pending'
        WHEN faulty THEN 'rejected'
        WHEN NOT priced THEN 'no_prices'
        ELSE 'ingested' END AS state
    FROM resolved LEFT JOIN counts USING (run_ts)
),
cards AS (
    SELECT run_ts, 'ingested' AS state, id, usd,
        row_number() OVER (PARTITION BY run_ts ORDER BY record_id) - 1 AS pos
    FROM feeds QUALIFY verdict = 'kept'
)
SELECT run_ts, pos, state, id, usd FROM states LEFT JOIN cards USING (run_ts, state)
"""

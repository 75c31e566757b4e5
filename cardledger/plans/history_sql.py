"""DuckDB SQL reference implementations of the history queries."""

from cardledger.plans.common_sql import (
    CATALOG_PRICES_CTE,
    LOGGED_CTE,
    OBSERVED_CTE,
    RECORDS_CTE,
    daily,
    number,
    parse_timestamp,
)

_CSV_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 7)

_CSV_LINES_CTE = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') THEN list_transform(
        [{", ".join(f"regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', {n})" for n in range(1, 8))}],
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) END AS field
    FROM csv_log_lines
),
lines AS (
    SELECT *, {parse_timestamp("field[1]")} AS snapshot_ts, field[2] AS card_name, field[3] AS card_id,
        field[4] AS collector_number, field[5] AS set_code, field[6] AS rarity,
        {number("field[7]")} AS usd
    FROM split
)"""

APPEND_SNAPSHOT_TO_HISTORY = f"""
WITH {LOGGED_CTE}, {CATALOG_PRICES_CTE}
SELECT snapshot_ts, card_name, card_id, collector_number, set_code, rarity, usd FROM logged
UNION ALL
SELECT TIMESTAMP '2025-08-31 08:00:00', * FROM catalog_prices
"""

REPLAY_FAILED_RUN = f"""
WITH {LOGGED_CTE}, {CATALOG_PRICES_CTE},
retry AS (SELECT (SELECT max(snapshot_ts) FROM logged) AS snapshot_ts, * FROM catalog_prices)
SELECT snapshot_ts, card_name, card_id, collector_number, set_code, rarity, usd
FROM logged ANTI JOIN retry USING (snapshot_ts)
UNION ALL
SELECT * FROM retry WHERE snapshot_ts IS NOT NULL
"""

IMPORT_CSV_LOG = f"""
WITH {_CSV_LINES_CTE},
judged AS (
    SELECT *, CASE
        WHEN line_text = 'timestamp,name,id,collector_number,set,rarity,usd' THEN 'header'
        WHEN field IS NULL THEN 'malformed'
        WHEN snapshot_ts IS NULL THEN 'bad_stamp'
        WHEN usd IS NULL OR NOT isfinite(usd) THEN 'bad_price'
        ELSE 'ok' END AS verdict
    FROM lines
)
SELECT line_id, verdict, snapshot_ts, card_name, card_id, collector_number, set_code, rarity, usd
FROM judged WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT line_id, verdict FROM judged WHERE verdict <> 'ok'
"""

MERGE_PRICE_LOGS = f"""
WITH {OBSERVED_CTE}, {_CSV_LINES_CTE},
other AS (
    SELECT snapshot_ts, card_id, max(usd) AS usd FROM lines
    WHERE snapshot_ts IS NOT NULL AND card_id IS NOT NULL AND isfinite(usd) GROUP BY ALL
)
SELECT snapshot_ts, card_id, coalesce(m.usd, s.usd) AS usd,
    CASE WHEN s.usd IS NULL THEN 'main' WHEN m.usd IS NULL THEN 'second' ELSE 'both' END AS origin,
    (m.usd <> s.usd) IS TRUE AS conflict
FROM observed m FULL JOIN other s USING (snapshot_ts, card_id)
"""

COMPACT_DAILY_HISTORY = f"""
WITH {LOGGED_CTE}
SELECT card_id, day, snapshot_ts, card_name, collector_number, set_code, rarity, usd,
    count(*) OVER (PARTITION BY card_id, day) AS n_rows
FROM logged
WHERE card_id IS NOT NULL AND isfinite(usd)
QUALIFY row_number() OVER (
    PARTITION BY card_id, day
    ORDER BY snapshot_ts DESC, usd DESC, card_name DESC NULLS LAST,
        collector_number DESC NULLS LAST, set_code DESC NULLS LAST, rarity DESC NULLS LAST
) = 1
"""

UPSERT_CURRENT_PRICES = f"""
WITH {OBSERVED_CTE}, {RECORDS_CTE},
seen AS (
    SELECT card_id, snapshot_ts AS priced_at, usd, true AS from_log FROM observed
    UNION ALL
    SELECT id, run_ts, usd, false FROM records WHERE has_text_id AND isfinite(usd)
)
SELECT card_id, priced_at, usd, CASE
    WHEN from_log THEN 'unchanged'
    WHEN bool_or(from_log) OVER (PARTITION BY card_id) THEN 'updated'
    ELSE 'inserted' END AS action
FROM seen
QUALIFY row_number() OVER (
    PARTITION BY card_id ORDER BY priced_at DESC, usd DESC, from_log DESC
) = 1
"""

PRICE_VALIDITY_INTERVALS = f"""
WITH {OBSERVED_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY snapshot_ts)
        - row_number() OVER (PARTITION BY card_id, usd ORDER BY snapshot_ts) AS island
    FROM observed
)
SELECT card_id, min(snapshot_ts) AS valid_from,
    lead(min(snapshot_ts)) OVER (PARTITION BY card_id ORDER BY min(snapshot_ts)) AS valid_to,
    usd, count(*) AS n_observations
FROM islands GROUP BY card_id, usd, island
"""

CARD_ATTRIBUTE_VERSIONS = f"""
WITH {LOGGED_CTE},
per_run AS (
    SELECT card_id, snapshot_ts, max([card_name, collector_number, set_code, rarity]) AS card
    FROM logged WHERE card_id || card_name || collector_number || set_code || rarity IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM per_run
    QUALIFY card IS DISTINCT FROM lag(card) OVER (PARTITION BY card_id ORDER BY snapshot_ts)
)
SELECT card_id, (row_number() OVER timeline)::INTEGER AS version, card[1] AS card_name,
    card[2] AS collector_number, card[3] AS set_code, card[4] AS rarity,
    snapshot_ts AS valid_from, lead(snapshot_ts) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY card_id ORDER BY snapshot_ts)
"""

ROLL_UP_OLD_HISTORY = f"""
WITH {daily()},
tiered AS (SELECT *, day < date_trunc('week', max(day) OVER () - 28) AS is_old FROM daily)
SELECT card_id, if(is_old, date_trunc('week', day)::DATE, day) AS period_start,
    if(is_old, 'week', 'day') AS grain, arg_min(usd, day) AS open_usd, max(usd) AS high_usd,
    min(usd) AS low_usd, arg_max(usd, day) AS close_usd, count(*) AS n_days
FROM tiered GROUP BY ALL
"""

ARCHIVE_RAW_FEEDS = """
WITH feeds AS (
    SELECT run_ts, download_uri, count(*) AS n_records,
        coalesce(sum(strlen(card_json)), 0)::BIGINT AS raw_bytes,
        list(card_json ORDER BY record_id) AS texts,
        row_number() OVER (ORDER BY max(landed_at), run_ts, download_uri) AS feed
    FROM feed_records GROUP BY run_ts, download_uri
),
firsts AS (
    SELECT card_json, min(feed) AS feed
    FROM feed_records JOIN feeds USING (run_ts, download_uri)
    WHERE card_json IS NOT NULL GROUP BY card_json
),
added AS (SELECT feed, count(*) AS n, sum(strlen(card_json)) AS bytes FROM firsts GROUP BY feed)
SELECT run_ts, download_uri, n_records, raw_bytes, coalesce(n, 0) AS n_new,
    coalesce(bytes, 0)::BIGINT AS new_bytes,
    (SELECT arg_min(b.run_ts, b.feed) FROM feeds b WHERE b.feed < a.feed AND b.texts = a.texts)
        AS same_as_run
FROM feeds a LEFT JOIN added USING (feed)
"""

"""DuckDB reference SQL for the ingestion queries."""

from cardledger.plans.common_sql import CATALOG_PRICES_CTE, RECORDS_CTE, data_list

_MANIFESTS_CTE = f"""
entries AS (
    SELECT run_ts, (place - 1)::INTEGER AS pos, entry ->> '$.type' AS type,
        entry ->> '$.download_uri' AS download_uri
    FROM (
        SELECT run_ts, unnest(list) AS entry, generate_subscripts(list, 1) AS place
        FROM (SELECT run_ts, {data_list("manifest_body")} AS list FROM fetch_runs)
    )
),
resolved AS (
    SELECT fetch_runs.*, pos IS NOT NULL AS found, download_uri
    FROM fetch_runs LEFT JOIN (
        SELECT DISTINCT ON (run_ts) * FROM entries WHERE type = 'default_cards' ORDER BY run_ts, pos
    ) USING (run_ts)
)"""

INGESTED_FEEDS_CTE = f"""{_MANIFESTS_CTE}, {RECORDS_CTE},
feeds AS (
    SELECT records.*, strftime(records.run_ts, '%d/%m/%Y, %H:%M:%S') AS "timestamp"
    FROM records JOIN resolved USING (run_ts, download_uri)
    WHERE manifest_status NOT BETWEEN 400 AND 599 AND feed_status NOT BETWEEN 400 AND 599
)"""

INGEST_TO_CSV_LOG = f"""
WITH {INGESTED_FEEDS_CTE}
SELECT "timestamp", nullif(name, '') AS name, nullif(id, '') AS id,
    nullif(collector_number, '') AS collector_number, nullif("set", '') AS "set",
    nullif(rarity, '') AS rarity, usd
FROM feeds
WHERE verdict = 'kept'
    AND run_ts NOT IN (SELECT run_ts FROM feeds WHERE verdict NOT IN ('kept', 'unpriced'))
"""

INGEST_WITH_QUARANTINE = f"""
WITH {INGESTED_FEEDS_CTE}
SELECT record_id, run_ts, NULL AS reject_reason, id, usd, NULL AS card_json
FROM feeds WHERE verdict = 'kept'
UNION ALL
SELECT record_id, run_ts, verdict, NULL, NULL, card_json
FROM feeds WHERE verdict NOT IN ('kept', 'unpriced')
"""

INGEST_RUN_REPORT = f"""
WITH {INGESTED_FEEDS_CTE},
counts AS (
    SELECT run_ts, count(*) FILTER (verdict = 'kept') AS n_kept,
        count(*) FILTER (verdict NOT IN ('kept', 'unpriced')) AS n_rejected
    FROM feeds GROUP BY run_ts
),
judged AS (
    SELECT *, CASE
        WHEN manifest_status IS NULL OR manifest_status BETWEEN 400 AND 599 THEN 'manifest_failed'
        WHEN download_uri IS NULL THEN 'no_dataset'
        WHEN feed_status IS NULL OR feed_status BETWEEN 400 AND 599 THEN 'feed_failed'
        WHEN n_kept IS NULL THEN 'no_feed'
        WHEN n_rejected > 0 THEN 'rejected'
        WHEN n_kept = 0 THEN 'no_prices'
        ELSE 'ok' END AS outcome
    FROM resolved LEFT JOIN counts USING (run_ts)
)
SELECT run_ts, if(outcome = 'manifest_failed', NULL, download_uri) AS download_uri, outcome,
    if(outcome = 'ok', n_kept, 0) AS n_rows
FROM judged
"""

SCAN_MANIFEST_ENTRIES = f"WITH {_MANIFESTS_CTE} SELECT * FROM entries"

RESOLVE_DEFAULT_DATASET = (
    f"WITH {_MANIFESTS_CTE} SELECT run_ts, found, download_uri FROM resolved"
)

_RAW_USD_EXPR = r"""CASE WHEN json_type(doc, '$.prices.usd') = 'DOUBLE'
    THEN regexp_extract(card_json, '"usd"\s*:\s*([-+.\deE]+)', 1) ELSE usd_text END"""

SCAN_FEED_FILES = f"""
WITH {RECORDS_CTE}
SELECT run_ts, download_uri, id, name, collector_number, "set", rarity,
    {_RAW_USD_EXPR} AS usd_text
FROM records
QUALIFY NOT bool_or(verdict = 'malformed_json') OVER (PARTITION BY run_ts, download_uri)
"""

VALIDATE_FEED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT record_id, run_ts, verdict, if(verdict = 'missing_key', first_absent, NULL) AS absent_key
FROM records
"""

CATALOG_FROM_FEEDS = f"""
WITH {INGESTED_FEEDS_CTE}
SELECT id AS card_id, name AS card_name, collector_number, "set" AS set_code, rarity,
    struct_pack(
        usd := {_RAW_USD_EXPR},
        usd_foil := doc ->> '$.prices.usd_foil', eur := doc ->> '$.prices.eur'
    ) AS prices,
    TRY_CAST(doc ->> '$.released_at' AS DATE) AS released_at, doc ->> '$.type_line' AS type_line,
    TRY_CAST(doc -> '$.colors' AS VARCHAR[]) AS colors, doc ->> '$.rules_text' AS rules_text
FROM feeds WHERE has_text_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, record_id DESC) = 1
"""

CATALOG_PRICE_SNAPSHOT = f"""
WITH {CATALOG_PRICES_CTE}
SELECT '31/08/2025, 08:00:00' AS "timestamp", card_name AS name, card_id AS id, collector_number,
    set_code AS "set", rarity, usd
FROM catalog_prices
"""

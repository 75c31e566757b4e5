"""DuckDB reference SQL for the search queries."""

from cardledger.plans.common_sql import (
    OBSERVED_CTE,
    SEARCHES_CTE,
    data_list,
    contains_all_terms,
    number,
    terms,
)

_RESPONSES_CTE = f"""
answers AS (
    SELECT *, CASE WHEN http_status = 200 THEN {data_list("response_body")} END AS list
    FROM (SELECT DISTINCT * FROM search_responses)
),
hits AS (
    SELECT request_id, (generate_subscripts(list, 1) - 1)::INTEGER AS pos, unnest(list) AS hit
    FROM answers
)"""

SEARCH_CARDS = f"""
WITH {SEARCHES_CTE}
SELECT query_id, card_id, card_name, collector_number, set_code, rarity, prices.usd AS usd_text
FROM searches JOIN card_catalog ON {contains_all_terms("card_name")}
"""

SEARCH_WITH_LATEST_PRICES = f"""
WITH {SEARCHES_CTE}, {OBSERVED_CTE},
matches AS (
    SELECT DISTINCT query_id, card_id FROM searches JOIN card_catalog ON {contains_all_terms("card_name")}
    WHERE card_id IS NOT NULL
),
latest AS (
    SELECT card_id, arg_max(usd, snapshot_ts) AS usd, max(snapshot_ts) AS priced_at
    FROM observed GROUP BY card_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY usd DESC NULLS LAST, card_id))::INT AS rank,
    card_id, usd, priced_at, count(*) OVER (PARTITION BY query_id) AS n_matches
FROM matches LEFT JOIN latest USING (card_id) QUALIFY rank <= 10
"""

GATE_HTTP_RESPONSES = """
SELECT request_id, http_status, (http_status < 400 OR http_status > 599) IS TRUE AS passes_no_error,
    (http_status = 200) IS TRUE AS passes_only_200
FROM search_responses
"""

DECODE_SEARCH_RESPONSES = f"""
WITH {_RESPONSES_CTE}
SELECT request_id, pos, http_status, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN list IS NULL THEN 'bad_body'
        WHEN len(list) = 0 THEN 'no_cards'
        ELSE 'ok' END AS outcome,
    hit ->> '$.id' AS card_id, hit ->> '$.name' AS card_name, hit ->> '$.prices.usd' AS usd_text
FROM answers LEFT JOIN hits USING (request_id)
"""

RECONCILE_SEARCH_PRICES = f"""
WITH {_RESPONSES_CTE}, {OBSERVED_CTE},
quotes AS (
    SELECT request_id, pos, asked_at, hit ->> '$.id' AS card_id,
        {number("(hit ->> '$.prices.usd')")} AS search_usd
    FROM answers JOIN hits USING (request_id) WHERE json_type(hit, '$.id') = 'VARCHAR'
),
compared AS (
    SELECT request_id, pos, q.card_id, search_usd, arg_max(usd, snapshot_ts) AS logged_usd
    FROM quotes q LEFT JOIN observed o ON q.card_id = o.card_id AND snapshot_ts <= asked_at
    WHERE isfinite(search_usd) GROUP BY ALL
)
SELECT *, CASE WHEN logged_usd IS NULL THEN 'not_logged' WHEN logged_usd = search_usd THEN 'same'
    ELSE 'different' END AS verdict
FROM compared
"""

FREQUENT_SEARCH_TERMS = f"""
WITH asked AS (SELECT DISTINCT request_id, unnest({terms("q")}) AS term FROM search_responses)
SELECT term, count(*) AS n_requests FROM asked GROUP BY term
HAVING 200 * count(*) >= (SELECT count(DISTINCT request_id) FROM asked)
"""

"""Pieces shared by the DuckDB statements beside each query.

Those statements say what a query returns in the plainest way, with no regard for scale. The tests
compare each query with its statement.
"""


def parse_timestamp(text: str) -> str:
    """The time of a valid day-first stamp, else null."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}, \d\d:\d\d:\d\d')
        THEN try_strptime({text}, '%d/%m/%Y, %H:%M:%S') END"""


def number(text: str) -> str:
    """The value of numeric text, else null."""
    return rf"""CASE WHEN regexp_full_match({text},
            '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
        THEN TRY_CAST({text} AS DOUBLE) END"""


def json_object(text: str) -> str:
    """The text as JSON if it is a complete object, else null."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def data_list(body: str) -> str:
    """The elements of a body's ``data`` list; null if it has no such list."""
    document = json_object(body)
    return f"""CASE WHEN json_type({document}, '$.data') = 'ARRAY'
        THEN json_extract({document}, '$.data[*]') END"""


def terms(text: str) -> str:
    """The distinct lower-cased words of a search text."""
    return rf"list_distinct(regexp_extract_all(lower({text}), '[^ \t\r\n]+'))"


LOGGED_CTE = f"""
logged AS (
    SELECT *, snapshot_ts::DATE AS day
    FROM (SELECT *, {parse_timestamp("stamp")} AS snapshot_ts FROM price_log)
    WHERE snapshot_ts IS NOT NULL
)"""

OBSERVED_CTE = f"""{LOGGED_CTE},
observed AS (
    SELECT card_id, snapshot_ts, day, max(usd) AS usd
    FROM logged WHERE card_id IS NOT NULL AND isfinite(usd) GROUP BY ALL
)"""


def daily(*by: str) -> str:
    """The tables ``logged`` and ``daily``, with one price per card, day and values of ``by``."""
    keys = [*by, "card_id"]
    return f"""{LOGGED_CTE},
daily AS (
    SELECT {", ".join(keys)}, day, first(usd ORDER BY snapshot_ts DESC, usd DESC) AS usd
    FROM logged
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} AND isfinite(usd) AND usd > 0
    GROUP BY ALL
)"""


RECORDS_CTE = f"""
parsed AS (SELECT *, {json_object("card_json")} AS doc FROM feed_records),
fields AS (
    SELECT *, doc ->> '$.name' AS name, doc ->> '$.id' AS id, doc ->> '$.set' AS "set",
        doc ->> '$.collector_number' AS collector_number, doc ->> '$.rarity' AS rarity,
        doc ->> '$.prices.usd' AS usd_text, {number("(doc ->> '$.prices.usd')")} AS usd,
        json_type(doc, '$.id') = 'VARCHAR' AS has_text_id,
        list_filter(['name', 'id', 'collector_number', 'set', 'rarity'],
            lambda k: NOT list_contains(json_keys(doc), k))[1] AS first_absent
    FROM parsed
),
records AS (
    SELECT *, CASE
        WHEN doc IS NULL OR json_type(doc, '$.prices') NOT IN ('OBJECT', 'NULL')
            THEN 'malformed_json'
        WHEN json_type(doc, '$.prices') = 'NULL' THEN 'null_prices'
        WHEN usd_text IS NULL THEN 'unpriced'
        WHEN first_absent IS NOT NULL THEN 'missing_key'
        WHEN usd IS NULL THEN 'bad_price'
        ELSE 'kept' END AS verdict
    FROM fields
)"""

CATALOG_PRICES_CTE = f"""
catalog_prices AS (
    SELECT card_name, card_id, collector_number, set_code, rarity, {number("prices.usd")} AS usd
    FROM card_catalog WHERE {number("prices.usd")} IS NOT NULL
)"""

SEARCHES_CTE = f"""
searches AS (SELECT query_id, {terms("q")} AS terms FROM search_queries WHERE len(terms) > 0)"""


def contains_all_terms(name: str) -> str:
    """Whether a name contains every term of a row of ``searches``."""
    return f"list_bool_and(list_transform(terms, lambda term: contains(lower({name}), term)))"

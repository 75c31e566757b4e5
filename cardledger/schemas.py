"""Explicit schemas. Nothing is inferred, so a collector number such as ``007`` stays a string."""

TABLE_SCHEMAS = {
    "fetch_runs": """
        run_ts timestamp_ntz, run_kind string, manifest_status int, manifest_body string,
        feed_status int""",
    "feed_records": """
        record_id bigint, run_ts timestamp_ntz, download_uri string, landed_at timestamp_ntz,
        card_json string""",
    "card_catalog": """
        card_id string, card_name string, collector_number string, set_code string, rarity string,
        prices struct<usd: string, usd_foil: string, eur: string>, released_at date,
        type_line string, colors array<string>, rules_text string""",
    "price_log": """
        stamp string, card_name string, card_id string, collector_number string, set_code string,
        rarity string, usd double""",
    "csv_log_lines": "line_id bigint, line_text string",
    "search_queries": "query_id bigint, q string",
    "search_responses": """
        request_id bigint, asked_at timestamp_ntz, q string, http_status int,
        response_body string""",
    "card_lists": """
        entry_id bigint, list_id bigint, card_id string, typed_name string, quantity int,
        added_at timestamp_ntz""",
}

# Maps the required keys of a priced card, as named in feeds and the CSV header, to table column
# names. Entries follow the column order of the log.
CARD_KEY_TO_COLUMN = {
    "name": "card_name",
    "id": "card_id",
    "collector_number": "collector_number",
    "set": "set_code",
    "rarity": "rarity",
}
CARD_COLUMNS = tuple(CARD_KEY_TO_COLUMN.values())

# The keys of a card's prices object.
CURRENCIES = ("usd", "usd_foil", "eur")

# Attributes that can change for a given card ID, in tie-breaking order.
CARD_ATTRIBUTES = ("card_name", "collector_number", "set_code", "rarity")

# The seven columns of a price snapshot, which are also the header of the CSV log.
SNAPSHOT_COLUMNS = (
    "timestamp",
    "name",
    "id",
    "collector_number",
    "set",
    "rarity",
    "usd",
)
SNAPSHOT_SCHEMA = """
    timestamp string, name string, id string, collector_number string, set string, rarity string,
    usd double"""

# Schema of a card in a feed. Variants distinguish a missing key (SQL null) from a null value
# (JSON null), which record validation depends on.
CARD_JSON_SCHEMA = """struct<
    name: variant, id: variant, collector_number: variant, set: variant, rarity: variant,
    prices: variant>"""
PRICES_JSON_SCHEMA = "struct<usd: variant>"
MANIFEST_ENTRY_JSON_SCHEMA = "struct<type: string, download_uri: string>"
SEARCH_HIT_JSON_SCHEMA = (
    "struct<id: variant, name: string, prices: struct<usd: string>>"
)

# The history schema is a superset of the price log's, so any reader of the log can also read it.
HISTORY_SCHEMA = f"""{TABLE_SCHEMAS["price_log"]},
    snapshot_ts timestamp_ntz, source string, record_id bigint, run_id string"""
QUARANTINE_SCHEMA = """
    record_id bigint, run_ts timestamp_ntz, reject_reason string, raw_text string, source string,
    run_id string"""

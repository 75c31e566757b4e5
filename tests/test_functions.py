"""Tests for column functions, using Python's parsers as the reference. Malformed input is synthetic."""

import csv
import io
import itertools
import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cardledger.functions.csv_text import split_csv_record
from cardledger.functions.json_text import decode_json, preserve_number_format
from cardledger.functions.prices import cast_price
from cardledger.functions.stamps import (
    parse_run_id,
    parse_stamp,
    format_run_id,
    format_snapshot_timestamp,
    timestamp_literal,
)
from cardledger.functions.text import normalize_name, search_terms
from tests.odd_tables import BAD_STAMPS, NON_NUMBERS, NUMBERS, PRICE_TEXTS, SKIPPED_HOUR
from tests.support import assert_rows_equal, card_json, create_df


def applied(spark, column_fn, texts):
    return create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", column_fn(F.col("text"))
    )


def test_cast_price_accepts_only_numeric_strings(spark):
    expected = [(text, float(text)) for text in NUMBERS] + [
        (text, None) for text in NON_NUMBERS
    ]
    assert_rows_equal(applied(spark, cast_price, PRICE_TEXTS), expected)


def test_parse_stamp_requires_exact_format_and_valid_datetime(spark):
    expected = dict.fromkeys(BAD_STAMPS) | {
        "29/02/2024, 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "29/02/2025, 00:00:00": None,
        "01/01/0000, 00:00:00": None,
    }
    assert_rows_equal(applied(spark, parse_stamp, expected), expected.items())


def test_run_timestamp_round_trips_in_both_formats_regardless_of_session_timezone(
    spark,
):
    run_ts = timestamp_literal(SKIPPED_HOUR)
    formatted_ts = format_snapshot_timestamp(run_ts)
    run_id = format_run_id(run_ts)
    assert_rows_equal(
        spark.range(1).select(
            formatted_ts, run_id, parse_stamp(formatted_ts), parse_run_id(run_id)
        ),
        [("09/03/2025, 02:30:00", "20250309T023000Z", SKIPPED_HOUR, SKIPPED_HOUR)],
    )


def test_timezone_aware_run_timestamp_is_converted_to_utc(spark):
    aware_ts = datetime(2025, 4, 17, 10, tzinfo=timezone(timedelta(hours=2)))
    assert_rows_equal(
        spark.range(1).select(timestamp_literal(aware_ts)),
        [(datetime(2025, 4, 17, 8),)],
    )


def test_decode_json_rejects_same_malformed_input_as_python(spark):
    rng = random.Random(1)
    valid_json = card_json(faces=[{"name": 'a"b\\'}, 1.5, None, True])
    texts = {valid_json[:end] for end in range(len(valid_json) + 1)} | {
        valid_json[1:],
        f'{valid_json},"a":1',
    }
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        random_char = rng.choice("{}[]\",:\\ \n01.-e'x")
        texts.add(
            valid_json[:position]
            + random_char
            + valid_json[position + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    def is_decodable(text):
        return decode_json(text, "struct<id: variant>").isNotNull()

    assert_rows_equal(
        applied(spark, is_decodable, texts),
        [(text, is_json_object(text)) for text in texts],
    )


def test_json_numbers_preserve_original_format(spark):
    def extract_usd(text):
        return decode_json(
            preserve_number_format(text, ["usd"]), "struct<usd: string>"
        )["usd"]

    expected = {
        f'{{"usd" : {number} }}': number
        for number in ("1.50", "22e-2", "7", "-0", "7.0")
    }
    expected |= {'{"usd": 01.5}': None, '{"usd": 1.5.0}': None}
    expected[json.dumps({"usd": '"usd":1.50,'})] = '"usd":1.50,'
    assert_rows_equal(applied(spark, extract_usd, expected), expected.items())


def test_split_csv_record_parses_standard_csv_writer_output(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('a ,"\n\r\\é', k=rng.randrange(4))) for _ in range(1500)
    ]
    records = list(itertools.batched(texts, 3))
    records.append(['"a' * 20_000, "b" * 20_000, ""])
    expected = {}
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = [
            field or None for field in fields
        ]
    assert_rows_equal(
        applied(spark, lambda line: split_csv_record(line, 3), expected),
        expected.items(),
    )


def test_tokenization_splits_only_on_spaces_tabs_and_line_breaks(spark):
    nbsp_token = "é\N{NO-BREAK SPACE}x"
    text = f" Red\tBOLT\r\nred  {nbsp_token.upper()} "
    assert applied(spark, search_terms, [text]).first()[1] == [
        "red",
        "bolt",
        nbsp_token,
    ]
    assert (
        applied(spark, normalize_name, [text]).first()[1]
        == f"red bolt red {nbsp_token}"
    )

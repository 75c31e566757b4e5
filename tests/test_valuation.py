"""Hand-computed tests of trade simulation, value at risk and quote conversion on synthetic data."""

from cardledger.models.risk import value_at_risk
from cardledger.models.trading import simulate_trades
from cardledger.operators.quotes import convert_to_usd, extract_other_quotes
from tests.support import (
    assert_rows_equal,
    card_json,
    day,
    make_feed_rows,
    create_df,
    make_timestamp,
)


def daily(spark, **prices_by_card):
    rows = [
        (card, day(n), float(usd))
        for card, series in prices_by_card.items()
        for n, usd in series.items()
    ]
    return create_df(spark, "card_id string, day date, usd double", rows)


def create_holdings_df(spark, rows):
    return create_df(spark, "list_id bigint, card_id string, quantity int", rows)


def test_signals_are_executed_at_next_price(spark):
    prices_df = daily(
        spark,
        twice={0: 10, 5: 10, 7: 12, 9: 15, 10: 20, 11: 18, 12: 30, 20: 8, 21: 4},
        too_late={0: 10, 7: 50},
        no_week={0: 10, 8: 50, 9: 50},
    )
    expected = [
        ("twice", day(9), 15.0, day(12), 30.0, 2.0),
        ("twice", day(20), 8.0, None, 4.0, 0.5),
    ]
    assert_rows_equal(simulate_trades(prices_df), expected)
    immediate_exits_df = simulate_trades(prices_df, fall=1.0)["bought_on", "sold_on"]
    assert_rows_equal(immediate_exits_df, [(day(9), day(10)), (day(20), day(21))])


def test_value_at_risk_applies_weekly_scenarios_to_whole_portfolio(spark):
    prices_df = daily(spark, a={0: 8, 1: 8, 7: 2, 8: 4}, b={1: 10}, unheld={2: 1, 9: 1})
    rows = [
        (1, "a", 1),
        (1, "a", 1),
        (1, "b", 1),
        (2, "b", 3),
        (3, "a", 0),
        (3, None, 1),
    ]
    actual_df = value_at_risk(create_holdings_df(spark, rows), prices_df, one_in=2)
    assert_rows_equal(actual_df, [(1, 18.0, 14.0, 13.0), (2, 30.0, 30.0, 30.0)])


def test_short_history_returns_value_with_null_risk(spark):
    actual_df = value_at_risk(
        create_holdings_df(spark, [(1, "a", 2)]), daily(spark, a={0: 1, 6: 3})
    )
    assert_rows_equal(actual_df, [(1, 6.0, None, None)])


def test_quotes_are_converted_at_daily_median_rate(spark):
    payloads = [
        card_json("a", prices={"usd": "1", "eur": "99"}),
        card_json(
            "a",
            prices={"usd": "2", "eur": " +2e0 ", "foil": "0", "tix": [1], "x": "inf"},
        ),
        r'{"id": "b", "prices": {"eur": "99", "usd": 1, "eur": 3}}',
        card_json("c", prices={"usd": "-1", "eur": 10, "USD": "5"}),
        card_json(7, prices={"eur": "1"}),
        card_json("d", prices={"eur": "1"}),
    ]
    later_run_rows = make_feed_rows(
        0, [card_json("d", prices=None)], -1, run_ts=make_timestamp(0, 9)
    )
    records_df = create_df(
        spark, "feed_records", make_feed_rows(0, payloads) + later_run_rows
    )
    assert_rows_equal(
        convert_to_usd(extract_other_quotes(records_df)).drop("day"),
        [
            ("a", "eur", 2.0, 1.0, 2.0, 1.0),
            ("b", "eur", 3.0, 3.0, 2.0, 1.5),
            ("c", "eur", 10.0, None, 2.0, 5.0),
            ("c", "USD", 5.0, None, None, None),
        ],
    )

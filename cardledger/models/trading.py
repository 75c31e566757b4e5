"""Backtest of a momentum strategy that buys after a price rise and sells on a trailing stop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.series import price_at_offset

_TRADE_SCHEMA = (
    "struct<bought_on: date, buy_usd: double, sold_on: date, end_usd: double>"
)
_ACCOUNT_SCHEMA = f"""struct<
    closed: array<{_TRADE_SCHEMA}>, bought_on: date, buy_usd: double, peak: double, signal: boolean>"""


def simulate_trades(
    daily_prices: DataFrame, rise: float = 1.2, fall: float = 0.9
) -> DataFrame:
    """Return one row per trade, with its purchase, its sale and the ``ratio`` of the two prices.

    A price of at least ``rise`` times the price seven days earlier signals buying one copy. A price
    of at most ``fall`` times the peak since purchase signals selling it. Signals execute at the
    card's next daily price, which avoids look-ahead bias. An open position has a null ``sold_on``
    and is valued at the last price. Each card's history is processed in a single pass in the JVM.
    """
    null = F.lit(None)

    def make_state(*values: Column) -> Column:
        return F.struct(*values).cast(_ACCOUNT_SCHEMA)

    def append_trade(state: Column, sold_on: Column, usd: Column) -> Column:
        trade = F.struct(state["bought_on"], state["buy_usd"], sold_on, usd)
        return F.array_append(state["closed"], trade.cast(_TRADE_SCHEMA))

    def update_state(state: Column, quote: Column) -> Column:
        day = quote["day"]
        usd = quote["usd"]
        has_position = state["bought_on"].isNotNull()
        peak = F.greatest(state["peak"], usd)

        def long_state(bought_on: Column, buy_usd: Column) -> Column:
            return make_state(
                state["closed"], bought_on, buy_usd, peak, usd <= fall * peak
            )

        def flat_state(closed_trades: Column) -> Column:
            return make_state(closed_trades, null, null, null, quote["rose"])

        return (
            F.when(
                has_position & state["signal"],
                flat_state(append_trade(state, day, usd)),
            )
            .when(has_position, long_state(state["bought_on"], state["buy_usd"]))
            .when(state["signal"], long_state(day, usd))
            .otherwise(flat_state(state["closed"]))
        )

    def finalize_trades(state: Column) -> Column:
        with_open_trade = append_trade(state, null, F.element_at("quotes", -1)["usd"])
        return F.when(state["bought_on"].isNull(), state["closed"]).otherwise(
            with_open_trade
        )

    with_buy_signal = daily_prices.withColumn(
        "rose", F.col("usd") >= rise * price_at_offset(-7)
    )
    quotes = F.sort_array(F.collect_list(F.struct("day", "usd", "rose"))).alias(
        "quotes"
    )
    trades = F.aggregate(
        "quotes", make_state(F.array(), *[null] * 4), update_state, finalize_trades
    )
    trade_rows = (
        with_buy_signal.groupBy("card_id")
        .agg(quotes)
        .select("card_id", F.inline(trades))
    )
    return trade_rows.withColumn("ratio", F.col("end_usd") / F.col("buy_usd"))

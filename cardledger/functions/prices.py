"""Parsing and validation of feed prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.columns import clip

# A decimal with optional sign and exponent, or nan, inf or infinity. Spark's own cast is more
# lenient: it also accepts Java literals such as 1.5d and 0x1p3.
NUMERIC_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf(?:inity)?)\s*+\z"
)


def extract_usd(prices: Column) -> Column:
    """Return a card's USD price string, or null if it has no prices or no USD price."""
    return prices.getField("usd")


def cast_price(text: Column) -> Column:
    """Cast a price string to a double without rounding; return null if it is not numeric."""
    signed_nan = F.lit(math.nan)
    return F.when(
        text.rlike(NUMERIC_PATTERN), F.coalesce(text.try_cast("double"), signed_nan)
    )


def is_finite(price: Column) -> Column:
    """Check that a price is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return (price > -math.inf) & (price < math.inf)


def is_positive(price: Column) -> Column:
    """Check that a price is finite and positive, and therefore safe for ratios and logarithms."""
    return (price > 0) & (price < math.inf)


def from_log(log_price: Column) -> Column:
    """Convert a natural-log price back to a price, clamped to stay finite and positive."""
    return F.exp(clip(log_price, -700.0, 700.0))

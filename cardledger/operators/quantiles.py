"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import whole
from cardledger.operators.skew import lookup_join, running_total
from cardledger.workspace import materialize

# Maximum number of rows from one group to sort in a single task.
MAX_VALUES_PER_TASK = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with its named, linearly interpolated quantiles.

    Rows of ``df`` must be distinct, with column ``n`` holding the frequency of each ``value_col``
    value. ``extra_aggs`` lists additional aggregates to compute per group. Spark's ``percentile``
    would buffer each group in memory, so this ranks the values and selects the required ranks
    instead. Groups with more than ``max_values`` rows are ranked across multiple tasks.
    """

    def aggregate_quantiles(ranked: DataFrame) -> DataFrame:
        quantiles = [
            _interpolate(value_col, p).alias(name) for name, p in probabilities.items()
        ]
        return ranked.groupBy(*keys).agg(*extra_aggs, *quantiles)

    group_window = Window.partitionBy(*keys).orderBy(value_col)
    weight = F.col("n")
    rank_cols = {
        "before": F.sum(weight).over(
            group_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - weight,
        "total": F.sum(weight).over(whole(group_window)),
    }
    df = materialize(df, "values")
    large_groups = (
        df.groupBy(*keys).count().filter(F.col("count") > max_values).drop("count")
    )
    if df.count() <= max_values or large_groups.isEmpty():
        return aggregate_quantiles(df.withColumns(rank_cols))

    large_groups = materialize(large_groups, "large_groups")
    ranked_small = lookup_join(df, large_groups, keys, "left_anti").withColumns(
        rank_cols
    )
    # Use the other columns as tiebreakers so that many equal values can span several tasks.
    order_by = [value_col, *df.drop(*keys, value_col).columns]
    ranked_large = running_total(
        lookup_join(df, large_groups, keys, "left_semi"), keys, order_by, weight
    )
    return aggregate_quantiles(ranked_small).unionByName(
        aggregate_quantiles(ranked_large)
    )


def _interpolate(value_col: str, probability: float) -> Column:
    position = (F.col("total") - 1) * probability
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col(value_col)))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(upper == lower, lower).otherwise(interpolated)

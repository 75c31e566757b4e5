"""Card price estimation from catalog attributes.

Cards are hashed into folds by id, and each fold is predicted by a model fitted on the other folds.
A card's own prices therefore never leak into its estimate, so the error on priced cards is a valid
out-of-sample measure of the error on unpriced ones.

The model is additive in log price. Each level of each categorical feature, such as rarity or type
line, has an effect that is backfitted with grouped sums. Set and card name effects are then
estimated from the mean residuals.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import total
from cardledger.functions.prices import cast_price, extract_usd, from_log, is_positive
from cardledger.functions.text import normalize_name
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize, staged, successive

N_FOLDS = 10
CATEGORICAL_FEATURES = ("rarity", "type_line", "number_marks", "year")
BACKFIT_ITERATIONS = 2

# Pseudo-counts that shrink effects towards zero, equivalent to extra cards with zero residual.
FEATURE_PRIOR_CARDS = 2.0
GROUP_PRIOR_CARDS = {"set_code": 20.0, "card_name": 0.5}


def estimate_prices(catalog: DataFrame) -> DataFrame:
    """Return each card's ``actual_usd``, if any, and its out-of-fold ``estimated_usd``."""
    with staged(_prepare_card_features(catalog), "cards") as cards, successive(
        "kinds"
    ) as checkpoint:
        fold_stats = checkpoint(_aggregate_out_of_fold(cards))
        for feature in CATEGORICAL_FEATURES * BACKFIT_ITERATIONS:
            fold_stats = checkpoint(_refit_feature_effect(fold_stats, feature))
        fitted_values = F.sort_array(
            F.collect_list(
                F.struct("fold", _fitted_value(CATEGORICAL_FEATURES).alias("fit"))
            )
        )["fit"]
        fitted_by_fold = fold_stats.groupBy(*CATEGORICAL_FEATURES).agg(
            fitted_values.alias("by_fold")
        )
        cards = materialize(
            lookup_join(cards, fitted_by_fold, CATEGORICAL_FEATURES).drop(
                *CATEGORICAL_FEATURES
            ),
            "fitted",
        )
    estimates = cards
    for group_col, prior_cards in GROUP_PRIOR_CARDS.items():
        effects = _estimate_group_effects(cards, group_col, prior_cards)
        estimates = lookup_join(estimates, effects, [group_col], "left")
    term_cols = [
        "by_fold",
        *(f"{group_col}_effects" for group_col in GROUP_PRIOR_CARDS),
    ]
    log_price = total(
        F.coalesce(F.col(name)[F.col("fold")], F.lit(0.0)) for name in term_cols
    )
    return estimates.select(
        "card_id", "actual_usd", from_log(log_price).alias("estimated_usd")
    )


def evaluate_price_estimates(estimates: DataFrame) -> dict:
    """Return the mean absolute log error on priced cards for the model and a median baseline."""
    log_actual = F.log("actual_usd")
    median = estimates.agg(F.percentile_approx(log_actual, 0.5)).first()[0]
    metrics = estimates.agg(
        F.count("actual_usd").alias("n_cases"),
        F.avg(F.abs(F.log("estimated_usd") - log_actual)).alias("log_mae"),
        F.avg(F.abs(F.lit(median) - log_actual)).alias("median_log_mae"),
    )
    return metrics.first().asDict()


def _prepare_card_features(catalog: DataFrame) -> DataFrame:
    usd = cast_price(extract_usd(F.col("prices")))
    attributes = [
        "card_name",
        "set_code",
        "rarity",
        "type_line",
        "collector_number",
        "released_at",
    ]
    cards = (
        catalog.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.max(F.when(is_positive(usd), usd)).alias("actual_usd"),
            *[F.max(name).alias(name) for name in attributes],
        )
    )
    features = {
        "rarity": F.lower("rarity"),
        "type_line": F.lower("type_line"),
        "number_marks": F.regexp_replace("collector_number", "[0-9a-z]", ""),
        "year": F.year("released_at"),
    }
    return cards.select(
        "card_id",
        "actual_usd",
        "set_code",
        normalize_name(F.col("card_name")).alias("card_name"),
        F.pmod(F.xxhash64("card_id"), F.lit(N_FOLDS)).alias("fold"),
        *[F.concat_ws("", features[name]).alias(name) for name in CATEGORICAL_FEATURES],
    )


def _aggregate_out_of_fold(cards: DataFrame) -> DataFrame:
    """Compute the out-of-fold count and sum of log prices per feature combination and fold."""
    log_prices = [
        F.when(F.col("fold") != fold, F.log("actual_usd")) for fold in range(N_FOLDS)
    ]
    means = [mean or 0.0 for mean in cards.agg(*map(F.avg, log_prices)).first()]
    aggregates = [
        F.struct(F.count(price).alias("n"), F.sum(price).alias("sum"))
        for price in log_prices
    ]
    return (
        cards.groupBy(*CATEGORICAL_FEATURES)
        .agg(F.array(*aggregates).alias("by_fold"))
        .select(*CATEGORICAL_FEATURES, F.posexplode("by_fold").alias("fold", "sums"))
        .select(
            *CATEGORICAL_FEATURES,
            "fold",
            "sums.*",
            F.lit(means)[F.col("fold")].alias("mean"),
        )
        .withColumns(
            {f"{feature}_effect": F.lit(0.0) for feature in CATEGORICAL_FEATURES}
        )
    )


def _fitted_value(features: Iterable[str]) -> Column:
    return total([F.col("mean"), *(F.col(f"{feature}_effect") for feature in features)])


def _refit_feature_effect(fold_stats: DataFrame, feature: str) -> DataFrame:
    """Set the effect of each level of ``feature`` to its shrunken mean partial residual."""
    residual = F.col("sum") - F.col("n") * _fitted_value(
        other for other in CATEGORICAL_FEATURES if other != feature
    )
    effect = F.coalesce(F.sum(residual), F.lit(0.0)) / (
        F.sum("n") + FEATURE_PRIOR_CARDS
    )
    effects = fold_stats.groupBy("fold", feature).agg(effect.alias(f"{feature}_effect"))
    return lookup_join(fold_stats.drop(f"{feature}_effect"), effects, ["fold", feature])


def _estimate_group_effects(
    cards: DataFrame, group_col: str, prior_cards: float
) -> DataFrame:
    """Compute the shrunken mean out-of-fold residual for each group and fold."""
    residuals = [
        F.when(F.col("fold") != fold, F.log("actual_usd") - F.col("by_fold")[fold])
        for fold in range(N_FOLDS)
    ]
    effects = [
        F.sum(residual) / (F.count(residual) + prior_cards) for residual in residuals
    ]
    return cards.groupBy(group_col).agg(F.array(*effects).alias(f"{group_col}_effects"))

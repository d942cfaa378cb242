"""Model the probability that a device's handle is missing.

The log-odds of a missing handle are an intercept plus one effect each for device type, country and
OS. The effects are fitted sequentially, each on the residuals of the earlier ones, and are shrunk
towards zero where there are few records. Unseen values have no effect, and null is treated as its
own category.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    struct,
    xxhash64,
)

from fieldtally.functions.missing import is_missing
from fieldtally.models.holdout import is_held_out, score_by_combination
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize

# Prior weights: the record count at which a value's observed and expected rates count equally.
_SHRINKAGE = {"device_type": 5, "country": 200, "device_os": 400}
FEATURES = tuple(_SHRINKAGE)

# Keeps probabilities strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class MissingHandleModel:
    """A log-odds intercept and a lookup table of ``value`` and ``effect`` for each feature."""

    level: float
    effects: dict[str, Lookup]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "MissingHandleModel":
        """Fit on records with the ``FEATURES`` and ``is_missing``. The input is read once."""
        counts = materialize(
            train_df.groupBy(*FEATURES).agg(
                count("*").alias("n"), count_if("is_missing").alias("missing")
            )
        )
        n, n_missing = (
            total or 0 for total in counts.agg(F.sum("n"), F.sum("missing")).first()
        )
        model = cls(math.log((n_missing + 1) / (n - n_missing + 1)), {})
        for feature, prior_weight in _SHRINKAGE.items():
            expected_rate = F.sum(col("n") * col("p_missing")) / F.sum("n")
            smoothed_rate = (F.sum("missing") + prior_weight * expected_rate) / (
                F.sum("n") + prior_weight
            )
            effect_df = (
                model._score_cells(counts)
                .groupBy(struct(feature).alias("value"))
                .agg((_logit(smoothed_rate) - _logit(expected_rate)).alias("effect"))
            )
            model = cls(
                model.level, {**model.effects, feature: Lookup(effect_df, "value")}
            )
        return model

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``p_missing`` to records with the ``FEATURES``."""
        return score_by_combination(records, FEATURES, self._score_cells)

    def _score_cells(self, combinations: DataFrame) -> DataFrame:
        scored = combinations.withColumns(
            {"log_odds": lit(self.level), "cell": xxhash64(*FEATURES)}
        )
        for feature, effect_lookup in self.effects.items():
            scored = (
                effect_lookup.attach(
                    scored.withColumn("value", struct(feature)), "cell", "left"
                )
                .withColumn("log_odds", col("log_odds") + coalesce("effect", lit(0.0)))
                .drop("value", "effect")
            )
        clipped = greatest(least("log_odds", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        return scored.withColumn("p_missing", 1 / (1 + exp(-clipped))).drop(
            "log_odds", "cell"
        )


def score_held_out(records: DataFrame) -> DataFrame:
    """Train on 80% of the feed's records and score the 20% holdout."""
    labelled = records.select(
        "record_id", *FEATURES, is_missing(col("handle")).alias("is_missing")
    ).distinct()
    model = MissingHandleModel.fit(labelled.where(~is_held_out()))
    return model.score(labelled.where(is_held_out())).select(
        "record_id", "is_missing", "p_missing"
    )


def _logit(probability: Column) -> Column:
    epsilon = lit(math.exp(-_MAX_LOG_ODDS))
    return ln(greatest(probability, epsilon) / greatest(1 - probability, epsilon))

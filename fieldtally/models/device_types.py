"""Predict a device's type from its operating system and country.

The prediction is a plurality vote that backs off from OS and country, to OS, to OS family, to all
devices. A country overrides the OS-level prediction only by a statistically significant margin. The
OS family, the lowercase name without its version, covers releases not seen in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    ifnull,
    lit,
    lower,
    regexp_extract,
    sqrt,
    struct,
)

from fieldtally.functions.missing import is_non_empty
from fieldtally.models.holdout import is_held_out, score_by_combination
from fieldtally.sinks.scratch import materialize

FEATURES = ("device_os", "country")

# The margin, in standard deviations of a tied vote, at which a country overrides the OS-level vote.
_DECISIVE_MARGIN = 2.0


@dataclass(frozen=True)
class DeviceTypeModel:
    """Lookup tables of ``key`` and ``winner``, from finest to coarsest, and a global fallback."""

    levels: Sequence[tuple[Column, DataFrame]]
    overall: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DeviceTypeModel":
        """Fit on records with the ``FEATURES`` and a ``device_type``. The input is read once."""
        votes = materialize(
            train_df.groupBy(*FEATURES, "device_type").agg(count("*").alias("n"))
        )
        os_country_key = struct(*FEATURES)
        os_key = struct("device_os")
        os_family_key = lower(regexp_extract("device_os", r"\p{L}+", 0))

        os_winners = _plurality_vote(votes, os_key)
        prior_votes = (
            votes.groupBy(*FEATURES)
            .agg((_DECISIVE_MARGIN * sqrt(F.sum("n"))).alias("n"))
            .withColumn("key", os_key)
            .join(os_winners, "key")
            .select(*FEATURES, col("winner").alias("device_type"), "n")
        )
        levels = [
            (
                os_country_key,
                _plurality_vote(votes.unionByName(prior_votes), os_country_key),
            ),
            (os_key, os_winners),
            (os_family_key, _plurality_vote(votes, os_family_key)),
        ]
        overall = _plurality_vote(votes, lit(True)).first()
        return cls(levels, overall.winner if overall else None)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_type`` to records with the ``FEATURES``."""
        return score_by_combination(records, FEATURES, self._predict_cells)

    def _predict_cells(self, combinations: DataFrame) -> DataFrame:
        predictions = combinations.withColumn(
            "predicted_type", lit(None).cast("string")
        )
        for key, winners in self.levels:
            predictions = (
                predictions.withColumn("key", key)
                .join(winners, "key", "left")
                .withColumn("predicted_type", coalesce("predicted_type", "winner"))
                .drop("key", "winner")
            )
        return predictions.withColumn(
            "predicted_type", ifnull("predicted_type", lit(self.overall))
        )


def impute_types(records: DataFrame) -> DataFrame:
    """Predict the device type for unlabelled records and for a 20% holdout of labelled ones."""
    distinct_df = records.select("record_id", "device_type", *FEATURES).distinct()
    is_train = is_non_empty(col("device_type")) & ~is_held_out()
    predictions = DeviceTypeModel.fit(distinct_df.where(is_train)).predict(
        distinct_df.where(~is_train)
    )
    return predictions.select("record_id", "device_type", "predicted_type")


def _plurality_vote(votes: DataFrame, key: Column) -> DataFrame:
    """Return the type with the most votes per key. Ties go to the first in UTF-8 byte order."""
    totals = votes.groupBy(key.alias("key"), "device_type").agg(
        (-F.sum("n")).alias("rank")
    )
    top_ranked = F.min(struct("rank", "device_type"))
    return totals.groupBy("key").agg(top_ranked["device_type"].alias("winner"))

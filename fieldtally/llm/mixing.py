"""Mix sources to target weights by upsampling and downsampling their documents.

Token counts are aggregated per source, and each source's sampling rate is its target size divided
by its actual size. A document is emitted floor(rate) times, plus once more if its hash is below
the fractional part of the rate. The source table stays distributed, so it scales to
high-cardinality sources such as web hosts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldtally.llm.documents import WORD, unwrap_rows, sanitize_text, wrap_rows
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import with_row_number
from fieldtally.sinks.scratch import materialize, stage

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])
    cases = [when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[index]
        ).drop("place")

    return assign_weights


class SourceMixer:
    """Resample documents so that each source's share of the corpus matches its weight.

    A document's size is its word count. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed to the other sources by weight. Because a few long
    documents can push a small source far off target, each source is split in two by hash,
    ``draws`` hash seeds are tried per split, and the pair closest to the target is used. A single
    draw is plain random sampling. The result is deterministic given the rows and ``seed``.

    Null text has size 0, and a null source is treated as a regular source. A source of size 0 has
    rate 1. Duplicate rows are each counted, and rows with the same id (including null) get the
    same random draw. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        max_repeats: float = 3,
        seed: int = 0,
        draws: int = 16,
    ):
        self._docs, self._seed = docs, seed
        self._sizes = stage(wrap_rows(docs, **_mix_columns()).drop("row"))
        totals = self._sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        weighted = weighting(
            materialize(totals).withColumn("source", col("key.source"))
        )
        rates = Lookup(_with_sampling_rates(materialize(weighted), max_repeats), "key")
        self._plan = Lookup(
            rates.rows.join(self._nearest_draws(rates, draws), "key"), "key"
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``weight``, ``source_size``, ``target`` and ``rate``."""
        return self._plan.rows.select(
            "source", "weight", "source_size", "target", "rate"
        )

    def counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, number of ``copies`` and source statistics."""
        copies = self._copies(col("draws")[_hash_split()]).alias("copies")
        with_plan = self._plan.attach(self._sizes, "doc_id")
        return with_plan.select(
            "doc_id", "size", copies, "source", "source_size", "target"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns and one row per sampled copy."""
        with_plan = self._plan.attach(wrap_rows(self._docs, **_mix_columns()), "doc_id")
        repeats = explode(
            array_repeat(lit(True), self._copies(col("draws")[_hash_split()]))
        )
        return unwrap_rows(with_plan.select("row", repeats))

    def _nearest_draws(self, rates: Lookup, draws: int) -> DataFrame:
        """Select the pair of ``draws``, one per split, that is closest to each source's target."""
        sampled_sizes = [
            F.sum(col("size") * self._copies(lit(draw))) for draw in range(draws)
        ]
        splits = rates.attach(self._sizes, "doc_id").groupBy(
            "key", "target", _hash_split().alias("half")
        )
        split_sizes = (
            splits.agg(array(*sampled_sizes).alias("taken"))
            .groupBy("key", "target")
            .agg(*(F.max(when(col("half") == split, col("taken"))) for split in (0, 1)))
            .toDF("key", "target", "one", "other")
        )
        best_draws_expr = """
            array_min(flatten(transform(nvl(one, array(0L)), (a, i) ->
                transform(nvl(other, array(0L)), (b, j) ->
                    struct(abs(a + b - target) AS miss, array(i, j) AS draws))))).draws AS draws
        """
        return split_sizes.selectExpr("key", best_draws_expr)

    def _copies(self, draw: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(self._seed), draw, "doc_id"), 11)
        has_extra_copy = hash_bits / float(2**53) < col("rate") - floor("rate")
        return (floor("rate") + has_extra_copy.cast("int")).cast("int")


def _mix_columns() -> dict[str, Column]:
    """Return the columns needed for mixing. The struct makes the source a null-safe join key."""
    size = regexp_count(sanitize_text(), lit(WORD)).cast("long")
    return {"doc_id": col("doc_id"), "key": struct("source"), "size": size}


def _hash_split() -> Column:
    return pmod(F.hash("doc_id"), lit(2))


def _with_sampling_rates(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` and ``rate``, allocating the corpus size by capped, weighted water-filling."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        capped_count, remaining_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size)
            - F.sum(when(is_capped, size).otherwise(0)) * float(max_repeats),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        size_per_weight = remaining_size / uncapped_weight
        prev_capped_count = capped_count
    target = least(cap, weight * size_per_weight)
    rate = coalesce(try_divide(target, size), lit(1.0))
    return sources.withColumns({"target": target, "rate": rate})


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("there must be weights, and none may be negative")

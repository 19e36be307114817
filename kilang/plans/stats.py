"""Approximate statistics and reproducible samples over the clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilang.operators.aggregate import canonical_spelling

# Rank accuracy of the quantile sketch: ranks are off by at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
SAMPLE_BUCKETS = 1_000_000


def price_quantiles_by_model(sales_clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of positive prices per model.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates map-side and
    never gathers a model's amounts in one place; each answer is an observed amount. Models
    are mapped to one spelling per folded name first, so the sketch runs as a hash aggregate.
    """
    rows = sales_clean.filter((F.col("price_amount") > 0) & F.col("model").isNotNull())
    rows = canonical_spelling(rows.select("model", "price_amount"), "model")
    q = F.percentile_approx("price_amount", [0.5, 0.9], accuracy)
    grouped = rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    amount = rows.schema["price_amount"].dataType
    return grouped.select(
        "model", F.col("n").cast("bigint"), F.col("q")[0].cast(amount).alias("p50"), F.col("q")[1].cast(amount).alias("p90")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the seed and the row's own values, so it does not depend on
    partitioning or task order and the same seed always selects the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.filter(F.pmod(h, F.lit(SAMPLE_BUCKETS)) < F.lit(int(round(fraction * SAMPLE_BUCKETS))))

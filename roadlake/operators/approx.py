"""Approximate aggregates: cheap forms of distinct counts and quantiles.

Distinct counts use Spark's DataSketches HLL sketches: small groups are held
as exact coupon lists, large ones as fixed-size registers, and sketches merge
map-side, so each group sends at most a few kilobytes through the shuffle
however many rows it has. Quantiles use Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.contract import NATURAL_KEY
from roadlake.functions.columns import key_hash, month_start

# log2 of the HLL register count: 2^14 registers give a relative standard
# error of about 0.8%, so a 5% bound is six standard errors away.
HLL_LG_K = 14

# Accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-NULL values of a column, as double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_keys(silver: DataFrame) -> DataFrame:
    """Estimated number of distinct natural keys delivered per month (NULL date its own group)."""
    rows = silver.select(month_start("meetdatum").alias("maand"), key_hash(NATURAL_KEY).alias("_k"))
    return rows.groupBy("maand").agg(approx_distinct("_k").alias("approx_keys"))


def approx_hourly_records(fact: DataFrame) -> DataFrame:
    """Estimated number of distinct current hourly records per site and month."""
    rows = fact.select("id_meetlocatie", month_start("meetdatum").alias("maand"), "gold_record_id")
    return rows.groupBy("id_meetlocatie", "maand").agg(approx_distinct("gold_record_id").alias("approx_records"))


def approx_flow_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usable hourly total flow per site."""
    rows = fact.where(
        F.col("is_totaalverkeer")
        & F.col("is_volledig_uur")
        & F.col("intensiteit_bruikbaar")
        & F.col("id_meetlocatie").isNotNull()
    )
    q = F.percentile_approx(F.col("gem_intensiteit").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("id_meetlocatie").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "id_meetlocatie",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )

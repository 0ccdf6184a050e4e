"""Events and growth on the road: traffic jams across sites, and flow from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.columns import exact_mean, ratio_double
from roadlake.operators.graph import connected_components
from roadlake.operators.sql import layer_sql

#: An hour is slow below this share (in percent) of the site's usual speed.
SLOW_PCT = 80


def _slow_hours(fact: DataFrame) -> DataFrame:
    """``site, hour, speed`` of the site-hours below their site's share of its median speed."""
    usable = fact.where("is_totaalverkeer and is_volledig_uur and snelheid_bruikbaar and id_meetlocatie is not null")
    hours = usable.groupBy(F.col("id_meetlocatie").alias("site"), F.col("start_meetperiode").alias("hour")).agg(
        exact_mean(F.sum("gem_snelheid"), F.count("*")).alias("speed"))
    usual = hours.groupBy("site").agg(
        F.expr("percentile_disc(0.5) within group (order by speed)").cast("decimal(18,6)").alias("usual"))
    return hours.join(usual, "site").where(F.col("speed") * 100 < F.col("usual") * SLOW_PCT).drop("usual")


def traffic_jams(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per jam: slow hours joined over time at a site, and along the road at the same time.

    The slow hours of a site that follow each other are first reduced to one
    stretch, so that only stretches of neighbouring sites are joined as a graph.
    """
    # Hours link only if exactly one hour apart: those starting at half past are a sequence of their own.
    minute = F.date_trunc("hour", "hour")
    sequence = Window.partitionBy("site", F.col("hour") - minute).orderBy("hour")
    apart = F.coalesce(F.lag("hour").over(sequence) + F.expr("interval 1 hour") != F.col("hour"), F.lit(True))
    slow = _slow_hours(fact).withColumn("begins", F.when(apart, F.col("hour")))
    slow = slow.withColumn("begins", F.last("begins", ignorenulls=True).over(sequence)).withColumn(
        "stretch", F.concat(F.col("begins").cast("string"), F.lit(" "), F.col("site"))).drop("begins").checkpoint()

    neighbours = registry.select(F.col("id_meetlocatie").alias("site"), F.explode(F.array("voorganger", "opvolger")).alias("next"))
    beside = slow.select(F.col("site").alias("next"), "hour", F.col("stretch").alias("v"))
    edges = slow.select("site", "hour", F.col("stretch").alias("u")).join(
        neighbours.where("site <> next").distinct(), "site").join(beside, ["next", "hour"]).select("u", "v").distinct()
    jams = connected_components(slow.select(F.col("stretch").alias("node")), edges)
    return slow.join(jams, slow["stretch"] == jams["node"]).groupBy("component").agg(
        F.min(F.struct("hour", "site")).alias("first"),
        F.max("hour").alias("last_hour"),
        F.count_distinct("site").alias("sites"),
        F.count("*").alias("site_hours"),
        F.min("speed").alias("lowest_speed"),
    ).select(F.col("first.hour").alias("first_hour"), F.col("first.site").alias("first_site"), "last_hour", "sites",
             "site_hours", "lowest_speed")


def yearly_flow_growth(fact: DataFrame) -> DataFrame:
    """Flow of each site against the year before, over what was measured in both years.

    A slot is one index, lane, month, day type and hour of the day. Comparing
    the mean flow of slots known in both years keeps missing hours from looking
    like less traffic.
    """
    usable = fact.where("is_totaalverkeer and is_volledig_uur and intensiteit_bruikbaar and id_meetlocatie is not null")
    start = F.col("start_meetperiode")
    slot = ["id_meetlocatie", "ndw_index", "rijstrook_rijbaan", "_month", "_weekend", "_hour"]
    levels = usable.select(
        "id_meetlocatie", "ndw_index", "rijstrook_rijbaan", F.month(start).alias("_month"), (F.weekday(start) >= 5).alias("_weekend"),
        F.hour(start).alias("_hour"), F.year(start).alias("jaar"), F.col("gem_intensiteit").cast("double").alias("_flow"),
    ).groupBy(*slot, "jaar").agg(F.avg("_flow").alias("_level"))
    before = F.lag(F.struct("jaar", "_level")).over(Window.partitionBy(*slot).orderBy("jaar"))
    both = levels.withColumn("_before", before).where(F.col("_before.jaar") == F.col("jaar") - 1)
    return both.groupBy("id_meetlocatie", "jaar").agg(
        F.count("*").alias("slots"), F.sum("_before._level").alias("previous_flow"), F.sum("_level").alias("current_flow"),
    ).withColumn("growth", ratio_double(F.col("current_flow"), F.col("previous_flow")))


YEARLY_FLOW_GROWTH_SQL = layer_sql(
    """, levels AS (
  SELECT id_meetlocatie, ndw_index, rijstrook_rijbaan, month(start_meetperiode) AS m, isodow(start_meetperiode) > 5 AS weekend,
         hour(start_meetperiode) AS h, year(start_meetperiode) AS jaar, avg(cast(gem_intensiteit AS DOUBLE)) AS flow
  FROM measured WHERE is_totaalverkeer AND f_flow AND id_meetlocatie IS NOT NULL GROUP BY ALL)
SELECT c.id_meetlocatie, cast(c.jaar AS INTEGER) AS jaar, count(*) AS slots, sum(p.flow) AS previous_flow, sum(c.flow) AS current_flow,
       sum(c.flow) / nullif(sum(p.flow), 0) AS growth
FROM levels c JOIN levels p ON p.jaar = c.jaar - 1 AND p.id_meetlocatie = c.id_meetlocatie AND p.m = c.m AND p.weekend = c.weekend
 AND p.h = c.h AND p.ndw_index IS NOT DISTINCT FROM c.ndw_index AND p.rijstrook_rijbaan IS NOT DISTINCT FROM c.rijstrook_rijbaan
GROUP BY c.id_meetlocatie, c.jaar"""
)

"""What later deliveries changed: revisions of published KPIs, and the size of corrections per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.columns import exact_mean, percentage
from roadlake.operators.dedup import exclude_source_files, fact_rows, latest_version, natural_key_hash, version_order
from roadlake.operators.kpis import DAILY_TOTAL_KEY, measure_conditions
from roadlake.plans.store import written

FIGURES = ("som_uurintensiteit", "gemiddelde_snelheid_gewogen", "dekking_intensiteit_pct")
PERCENTS = (10, 50, 90)


def _additive_parts() -> dict[str, Column]:
    """What one current row adds to the sums behind the three figures."""
    c = measure_conditions()
    speed = F.coalesce(F.col("gewogen_gem_snelheid"), F.col("gem_snelheid"))
    zero = F.lit(0).cast("decimal(18,6)")
    return {
        "full": c["full"].cast("long"),
        "flow_hours": c["flow"].cast("long"),
        "flow": F.when(c["flow"], F.col("gem_intensiteit")).otherwise(zero),
        "speed_sum": F.when(c["weighted"], speed * F.col("waarnemingen_snelheid")).otherwise(F.lit(0).cast("decimal(37,12)")),
        "speed_weight": F.when(c["weighted"], F.col("waarnemingen_snelheid")).otherwise(zero),
    }


def kpi_revisions(silver: DataFrame) -> DataFrame:
    """Per batch, the published daily total-traffic figures that it changed, with old and new values.

    Batches are published in order of registration, then of id. A row that
    becomes the current version of its measurement adds its own parts to the
    sums of its day and takes those of the version before off again. These
    signed changes, added up over the batches, are the sums of every
    publication; no publication is built.
    """
    parts = _additive_parts()
    version = F.struct("batch_ingestietijdstip", "source_row_number", "batch_id", *(v.alias(k) for k, v in parts.items()))
    rows = fact_rows(silver).where("is_totaalverkeer").select("gold_record_id", *DAILY_TOTAL_KEY, version.alias("own"))
    arrival = Window.partitionBy("gold_record_id").orderBy("own.batch_ingestietijdstip", "own.batch_id", "own.source_row_number")
    rows = rows.withColumns({
        "best": F.max("own").over(arrival.rowsBetween(Window.unboundedPreceding, 0)),
        "before": F.max("own").over(arrival.rowsBetween(Window.unboundedPreceding, -1)),
    }).where(F.col("best") == F.col("own"))

    def change(part: str) -> Column:
        new, old = F.col(f"own.{part}"), F.col(f"before.{part}")
        return F.sum(F.when(old.isNull(), new).otherwise(new - old)).alias(part)

    changes = rows.groupBy(*DAILY_TOTAL_KEY, "own.batch_ingestietijdstip", "own.batch_id").agg(*map(change, parts))
    published = Window.partitionBy(*DAILY_TOTAL_KEY).orderBy("batch_ingestietijdstip", "batch_id")
    sums = changes.withColumns({part: F.sum(part).over(published.rowsBetween(Window.unboundedPreceding, 0)) for part in parts})
    weight = F.when(F.col("speed_weight") != 0, F.col("speed_weight").cast("decimal(28,6)"))
    figures = sums.select("*", F.struct(
        F.when(F.col("flow_hours") > 0, F.col("flow").cast("decimal(28,6)")).alias(FIGURES[0]),
        F.round(F.try_divide(F.col("speed_sum").cast("decimal(38,6)"), weight), 6).cast("decimal(18,6)").alias(FIGURES[1]),
        percentage(F.col("flow_hours"), F.col("full")).alias(FIGURES[2]),
    ).alias("new"))
    revised = figures.withColumn("old", F.lag("new").over(published)).where(F.col("old").isNotNull() & (F.col("old") != F.col("new")))
    return revised.select("batch_id", *DAILY_TOTAL_KEY,
                          *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in FIGURES for side in ("old", "new")))


def replaced_versions(silver: DataFrame) -> DataFrame:
    """``batch_id``, and the change of flow and speed, of every row that replaces one of another batch.

    Of each batch the first-ranked row per measurement counts.
    """
    rows = exclude_source_files(silver).select(
        natural_key_hash().alias("key"), "batch_id", "batch_ingestietijdstip", "source_row_number", "gem_intensiteit", "gem_snelheid")
    kept = latest_version(rows, ("key", "batch_id"))
    ranked = Window.partitionBy("key").orderBy(*version_order())
    older = F.lead(F.struct("gem_intensiteit", "gem_snelheid")).over(ranked)
    return kept.withColumn("older", older).where("older is not null").select(
        "batch_id", (F.col("gem_intensiteit") - F.col("older.gem_intensiteit")).cast("decimal(19,6)").alias("flow"),
        (F.col("gem_snelheid") - F.col("older.gem_snelheid")).cast("decimal(19,6)").alias("speed"))


def value_drift(silver: DataFrame) -> DataFrame:
    """Per batch that replaces rows, how far it moved their flow and speed: counts, mean and exact percentiles.

    Changes are counted by value and sorted over many tasks, so a batch with
    most of all corrections is spread too. The sizes of a batch's shares tell
    in which share a percentile lies, and only that share is searched.
    """
    changes = written(replaced_versions(silver), "replaced-versions")
    group = ("batch_id", "measure")
    long = changes.select("batch_id", F.explode(F.create_map(F.lit("flow"), "flow", F.lit("speed"), "speed")).alias("measure", "change"))
    values = long.where("change is not null").groupBy(*group, "change").agg(F.count("*").alias("n"), F.sum("change").alias("total"))
    sorted_values = values.repartitionByRange(*group, "change").withColumn("share", F.spark_partition_id())
    values = written(sorted_values, "changes-by-value")

    shares = values.groupBy(*group, "share").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.when(F.col("change") > 0, F.col("n"))).alias("up"),
        F.sum(F.when(F.col("change") < 0, F.col("n"))).alias("down"))
    everything = Window.partitionBy(*group)
    in_order = everything.orderBy("share").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.withColumns({"all": F.sum("n").over(everything), "before": F.sum("n").over(in_order) - F.col("n")})
    ranks = shares.select(*group, "share", "n", "before", "all", F.explode(F.array(*map(F.lit, PERCENTS))).alias("percent"))
    ranks = ranks.withColumn("rank", F.expr("(percent * all + 99) div 100") - F.col("before")).where("rank between 1 and n")
    up_to = Window.partitionBy(*group, "share").orderBy("change").rowsBetween(Window.unboundedPreceding, 0)
    reached = values.join(ranks.select(*group, "share").distinct(), [*group, "share"], "left_semi").select(
        *group, "share", "change", F.sum("n").over(up_to).alias("reached"))
    found = reached.join(ranks.select(*group, "share", "percent", "rank"), [*group, "share"]).where("reached >= rank")
    percentiles = found.groupBy(*group).agg(*(F.min(F.when(F.col("percent") == p, F.col("change"))).alias(f"p{p}") for p in PERCENTS))

    sums = shares.groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("n", "total", "up", "down"))).join(percentiles, [*group])
    sums = sums.withColumn("mean", exact_mean(F.col("total").cast("decimal(28,6)"), F.col("n"), precision=19))
    out = changes.groupBy("batch_id").agg(F.count("*").alias("replaced"))
    for measure in ("flow", "speed"):
        counts = [F.coalesce(c, F.lit(0)).alias(f"{measure}_{c}") for c in ("n", "up", "down")]
        own = sums.where(F.col("measure") == measure).select(
            "batch_id", *counts, *(F.col(c).alias(f"{measure}_{c}") for c in ("mean", *(f"p{p}" for p in PERCENTS))))
        out = out.join(own, "batch_id", "left").fillna(0, [f"{measure}_{c}" for c in ("n", "up", "down")])
    return out

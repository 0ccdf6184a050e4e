"""Gold fact: the current version of every hourly measurement.

A measurement (natural key) can arrive many times, within one delivery and
across deliveries. The fact keeps the row of the latest registered batch,
then the highest row number, then the highest batch id, so the choice is
deterministic. The latest version wins even when it is unusable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.contract import NATURAL_KEY, TEST_EXPORT_NAME
from roadlake.functions.columns import is_total, key_hash, minutes_between
from roadlake.operators.sql import layer_sql

FACT_COLUMNS = (
    "gold_record_id",
    "bronze_record_id",
    "batch_id",
    "source_row_number",
    "bron_object_key",
    "bron_bestandsnaam",
    "batch_ingestietijdstip",
    "id_meetlocatie",
    "ndw_index",
    "start_meetperiode",
    "eind_meetperiode",
    "meetdatum",
    "meetuur",
    "meetduur_minuten",
    "is_volledig_uur",
    "rijstrook_rijbaan",
    "voertuigcategorie",
    "is_totaalverkeer",
    "gem_intensiteit",
    "gem_snelheid",
    "gewogen_gem_snelheid",
    "waarnemingen_intensiteit",
    "waarnemingen_snelheid",
    "gebruikte_minuten_intensiteit",
    "gebruikte_minuten_snelheid",
    "intensiteit_bruikbaar",
    "snelheid_bruikbaar",
    "kwaliteitsstatus",
    "data_error_intensiteit",
    "data_error_snelheid",
    "technical_exclusion",
    "traffic_flow_deviation_exclusions",
)

def version_order() -> tuple[Column, ...]:
    """Version order: the first row in this order is the current version."""
    return (
        F.col("batch_ingestietijdstip").desc_nulls_last(),
        F.col("source_row_number").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
    )


def natural_key_hash(cols: Sequence[str] = NATURAL_KEY) -> Column:
    """``gold_record_id``: depends on the natural key only, never on the batch."""
    return key_hash(cols)


def exclude_source_files(df: DataFrame, names: Sequence[str] = (TEST_EXPORT_NAME,)) -> DataFrame:
    """Drop rows of the named source files (exact base name), before ranking."""
    return df.where(~F.coalesce(F.col("bron_bestandsnaam").isin(*names), F.lit(False)))


def version_rank(key: Sequence[str] = NATURAL_KEY, order: Sequence[Column] | None = None) -> Column:
    return F.row_number().over(Window.partitionBy(*key).orderBy(*(order or version_order())))


def latest_version(df: DataFrame, key: Sequence[str] = NATURAL_KEY, order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order``. NULL key values are equal.

    ``row_number() == 1`` is planned with a partial top-1 (WindowGroupLimit)
    before the shuffle, so a key delivered millions of times sends one row
    per map task, not all its versions, to a single reducer.
    """
    return df.withColumn("_version", version_rank(key, order)).where(F.col("_version") == 1).drop("_version")


def period_flags(df: DataFrame) -> DataFrame:
    """Duration in minutes, full-hour flag and total-traffic flag."""
    df = df.withColumn("meetduur_minuten", minutes_between("start_meetperiode", "eind_meetperiode"))
    return df.withColumns(
        {
            "is_volledig_uur": F.col("meetduur_minuten") == F.lit(60).cast("decimal(18,6)"),
            "is_totaalverkeer": is_total("voertuigcategorie"),
        }
    )


def fact_rows(silver: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Graded rows in the shape of the fact (test export dropped), before deduplication."""
    rows = exclude_source_files(silver).withColumn("gold_record_id", natural_key_hash())
    return period_flags(rows).select(*columns)


def hourly_fact(silver: DataFrame) -> DataFrame:
    """The 32-column current fact for all categories, partial and unusable periods included."""
    return fact_rows(latest_version(exclude_source_files(silver)))


# Rows of one date per task at most.
ROWS_PER_DATE_PART = 1_000_000


def latest_version_by_date(df: DataFrame) -> DataFrame:
    """:func:`latest_version` with the rows of a date together and in order, ready to be written by date.

    One exchange and one sort serve both. A date with more rows than
    ``ROWS_PER_DATE_PART`` is dealt over several tasks by site and period.
    """
    parts = df.groupBy(F.col("meetdatum").alias("_date")).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_DATE_PART).alias("_parts"))
    dealt = df.join(F.broadcast(parts), F.col("meetdatum").eqNullSafe(F.col("_date")))
    dealt = dealt.withColumn("_part", F.pmod(F.hash("id_meetlocatie", "start_meetperiode"), "_parts")).drop("_date", "_parts")
    return latest_version(dealt.repartition("meetdatum", "_part"), ("meetdatum", "_part", *NATURAL_KEY)).drop("_part")


def hourly_fact_spans(silver: DataFrame, steps: DataFrame) -> DataFrame:
    """The facts after every step of loading batches one after another, in one table.

    ``steps(batch_id, step)`` numbers the batches. The rows with ``step <= s``
    and ``until`` NULL or above ``s`` are :func:`hourly_fact` over the batches
    up to step ``s``. Every version is read once, however many steps there are.
    """
    rows = exclude_source_files(silver).join(steps, "batch_id").repartition(*NATURAL_KEY)
    rows = latest_version(rows, (*NATURAL_KEY, "step"))
    in_steps = Window.partitionBy(*NATURAL_KEY).orderBy("step")
    # Structs compare field by field with NULL lowest, which is the version order.
    version = F.struct("batch_ingestietijdstip", "source_row_number", "batch_id")
    became_current = rows.withColumn("_best", F.max(version).over(in_steps)).where(version.eqNullSafe(F.col("_best")))
    return fact_rows(became_current.withColumn("until", F.lead("step").over(in_steps)), (*FACT_COLUMNS, "step", "until"))


def hourly_fact_by_date(silver: DataFrame) -> DataFrame:
    """:func:`hourly_fact`, ready to be written by date."""
    return fact_rows(latest_version_by_date(exclude_source_files(silver)))


def unprocessed_batches(source: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of ``source`` whose batch is not in ``done`` (an anti-join on batch_id).

    ``done`` is one row per processed batch, so the planner broadcasts it when
    small and shuffles otherwise.
    """
    return source.join(done.select("batch_id").distinct(), "batch_id", "left_anti")


def schema_sync(target: DataFrame, delta: DataFrame) -> DataFrame:
    """``target`` in the shape of ``delta``: columns new in ``delta`` are NULL for
    old rows, columns ``delta`` dropped are dropped, and types follow ``delta``."""
    cols = []
    for field in delta.schema.fields:
        if field.name in target.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def keyed_upsert(target: DataFrame, delta: DataFrame, key: Sequence[str]) -> DataFrame:
    """Delete-then-insert: rows of ``delta`` replace rows of ``target`` with the
    same key (compared NULL-safely); the result has the shape of ``delta``."""
    keys = delta.select(*(F.col(k).alias(f"_k_{k}") for k in key)).distinct()
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    kept = schema_sync(target, delta).join(keys, cond, "left_anti")
    return kept.unionByName(delta)


HOURLY_FACT_SQL = layer_sql(
    """SELECT gold_record_id, bronze_record_id, batch_id, source_row_number, bron_object_key, bron_bestandsnaam,
         batch_ingestietijdstip, id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, meetdatum, meetuur,
         meetduur_minuten, is_volledig_uur, rijstrook_rijbaan, voertuigcategorie, is_totaalverkeer, gem_intensiteit,
         gem_snelheid, gewogen_gem_snelheid, waarnemingen_intensiteit, waarnemingen_snelheid,
         gebruikte_minuten_intensiteit, gebruikte_minuten_snelheid, intensiteit_bruikbaar, snelheid_bruikbaar,
         kwaliteitsstatus, data_error_intensiteit, data_error_snelheid, technical_exclusion,
         traffic_flow_deviation_exclusions
       FROM fact_flags"""
)

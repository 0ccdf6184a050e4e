"""Silver: quality grading of every staged measurement, and profiles over it.

Grading keeps every version of every measurement; deduplication happens only
in the gold fact. The quality status is one value per row (first matching
rule wins), while usability is decided per measure, because an error on the
flow does not make the speed unusable and vice versa.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import count_where
from roadlake.operators.sql import layer_sql
from roadlake.operators.staging import STAGING_COLUMNS

SILVER_COLUMNS = STAGING_COLUMNS + (
    "meetdatum",
    "meetuur",
    "kwaliteitsstatus",
    "intensiteit_bruikbaar",
    "snelheid_bruikbaar",
)


def quality_status() -> Column:
    """Five-way status; the first matching rule wins."""
    flow, speed = F.col("gem_intensiteit"), F.col("gem_snelheid")
    return (
        F.when(F.col("technical_exclusion").isNotNull(), "technisch_uitgesloten")
        .when((F.col("data_error_intensiteit") == 1) | (F.col("data_error_snelheid") == 1), "datafout")
        .when(flow.isNull() & speed.isNull(), "geen_meting")
        .when(flow.isNull() | speed.isNull(), "gedeeltelijke_meting")
        .otherwise("bruikbaar")
    )


def _usable(value: str, error_code: str, excluded: str) -> Column:
    return (
        F.col(value).isNotNull()
        & F.coalesce(F.col(error_code) == 0, F.col(error_code).isNull())
        & ~F.col(excluded)
    )


def usability_flags() -> dict[str, Column]:
    """A measure is usable when its cleaned value exists, its own error code is
    NULL or 0 and its own exclusion token is absent. Speed needs the plain
    mean speed; a weighted speed alone is not enough."""
    return {
        "intensiteit_bruikbaar": _usable("gem_intensiteit", "data_error_intensiteit", "intensiteit_technisch_uitgesloten"),
        "snelheid_bruikbaar": _usable("gem_snelheid", "data_error_snelheid", "snelheid_technisch_uitgesloten"),
    }


def silver_measurements(staging: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Staging plus measurement date and hour (of the period start), status and usability."""
    graded = staging.withColumns(
        {
            "meetdatum": F.to_date(F.col("start_meetperiode")),
            "meetuur": F.hour(F.col("start_meetperiode")).cast("smallint"),
            "kwaliteitsstatus": quality_status(),
            **usability_flags(),
        }
    )
    return graded.select(*SILVER_COLUMNS, *extra_fields)


def site_profile(silver: DataFrame) -> DataFrame:
    """Per site and index: first start, last end, rows, usable rows, distinct lanes and categories.

    Two exact distinct counts in one aggregation make Spark expand each row
    once per distinct column; both columns have few values per site, so the
    partial aggregation before the shuffle collapses the expansion.
    """
    return silver.groupBy("id_meetlocatie", "ndw_index").agg(
        F.min("start_meetperiode").alias("eerste_meetperiode"),
        F.max("eind_meetperiode").alias("laatste_meetperiode"),
        F.count(F.lit(1)).alias("aantal_records"),
        count_where(F.col("kwaliteitsstatus") == "bruikbaar").alias("aantal_bruikbare_records"),
        F.count_distinct("rijstrook_rijbaan").alias("aantal_rijstrookwaarden"),
        F.count_distinct("voertuigcategorie").alias("aantal_voertuigcategorieen"),
    )


def status_profile(silver: DataFrame) -> DataFrame:
    """Per date and quality status: rows, usable flow and speed, rows without
    category and rows with a traffic-flow deviation marker (which excludes nothing)."""
    return silver.groupBy("meetdatum", "kwaliteitsstatus").agg(
        F.count(F.lit(1)).alias("aantal_records"),
        count_where(F.col("intensiteit_bruikbaar")).alias("aantal_intensiteit_bruikbaar"),
        count_where(F.col("snelheid_bruikbaar")).alias("aantal_snelheid_bruikbaar"),
        count_where(F.col("voertuigcategorie").isNull()).alias("aantal_zonder_voertuigcategorie"),
        count_where(F.col("traffic_flow_deviation_exclusions").isNotNull()).alias("aantal_met_verkeersafwijking"),
    )


def period_order_violations(silver: DataFrame) -> DataFrame:
    """Graded rows whose period end is not after its start (zero length included)."""
    return silver.where(F.col("start_meetperiode") >= F.col("eind_meetperiode")).select(
        "bronze_record_id", "batch_id", "source_row_number", "id_meetlocatie", "start_meetperiode", "eind_meetperiode"
    )


REQUIRED_FIELDS = ("id_meetlocatie", "ndw_index", "start_meetperiode", "eind_meetperiode")


def required_field_violations(silver: DataFrame, fields: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """One row per graded row and required field that is missing."""
    missing = F.filter(
        F.array(*(F.when(F.col(f).isNull(), F.lit(f)) for f in fields)),
        lambda v: v.isNotNull(),
    )
    any_missing = F.lit(False)
    for f in fields:
        any_missing = any_missing | F.col(f).isNull()
    return silver.where(any_missing).select(
        "bronze_record_id", "batch_id", "source_row_number", F.explode(missing).alias("field")
    )


SILVER_MEASUREMENTS_SQL = layer_sql("SELECT * FROM silver")

SITE_PROFILE_SQL = layer_sql(
    """SELECT id_meetlocatie, ndw_index,
         min(start_meetperiode) AS eerste_meetperiode, max(eind_meetperiode) AS laatste_meetperiode,
         count(*) AS aantal_records, count(*) FILTER (WHERE kwaliteitsstatus = 'bruikbaar') AS aantal_bruikbare_records,
         count(DISTINCT rijstrook_rijbaan) AS aantal_rijstrookwaarden, count(DISTINCT voertuigcategorie) AS aantal_voertuigcategorieen
       FROM silver GROUP BY id_meetlocatie, ndw_index"""
)

STATUS_PROFILE_SQL = layer_sql(
    """SELECT meetdatum, kwaliteitsstatus, count(*) AS aantal_records,
         count(*) FILTER (WHERE intensiteit_bruikbaar) AS aantal_intensiteit_bruikbaar,
         count(*) FILTER (WHERE snelheid_bruikbaar) AS aantal_snelheid_bruikbaar,
         count(*) FILTER (WHERE voertuigcategorie IS NULL) AS aantal_zonder_voertuigcategorie,
         count(*) FILTER (WHERE traffic_flow_deviation_exclusions IS NOT NULL) AS aantal_met_verkeersafwijking
       FROM silver GROUP BY meetdatum, kwaliteitsstatus"""
)

PERIOD_ORDER_VIOLATIONS_SQL = layer_sql(
    """SELECT bronze_record_id, batch_id, source_row_number, id_meetlocatie, start_meetperiode, eind_meetperiode
       FROM silver WHERE start_meetperiode >= eind_meetperiode"""
)

REQUIRED_FIELD_VIOLATIONS_SQL = layer_sql(
    """SELECT bronze_record_id, batch_id, source_row_number, 'id_meetlocatie' AS field FROM silver WHERE id_meetlocatie IS NULL
       UNION ALL SELECT bronze_record_id, batch_id, source_row_number, 'ndw_index' FROM silver WHERE ndw_index IS NULL
       UNION ALL SELECT bronze_record_id, batch_id, source_row_number, 'start_meetperiode' FROM silver WHERE start_meetperiode IS NULL
       UNION ALL SELECT bronze_record_id, batch_id, source_row_number, 'eind_meetperiode' FROM silver WHERE eind_meetperiode IS NULL"""
)

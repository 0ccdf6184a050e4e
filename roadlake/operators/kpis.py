"""Gold daily KPIs over the hourly fact.

Sums and means use full hours (exactly 60 minutes) that are usable for the
measure. Weighted speed keeps its numerator and weight so that any roll-up
divides summed parts instead of averaging daily means. Coverage divides usable
full hours by delivered full hours; hours never delivered do not lower it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import calendar_columns, count_where, exact_mean, percentage, sum_where
from roadlake.operators.plausibility import is_negative, is_number
from roadlake.operators.sql import layer_sql

DAILY_TOTAL_KEY = ("meetdatum", "id_meetlocatie", "ndw_index", "rijstrook_rijbaan")
DAILY_CATEGORY_KEY = DAILY_TOTAL_KEY + ("voertuigcategorie",)

DIRECTION_KEY = ("meetdatum", "id_meetlocatie", "rijrichting", "voertuigcategorie")
DIRECTION_FIELDS = ("rijrichting", "spreiding_intensiteit", "spreiding_snelheid")

DAILY_TOTAL_COLUMNS = (
    "meetdatum",
    "meetjaar",
    "meetmaand",
    "iso_week",
    "weekdag_iso",
    "id_meetlocatie",
    "ndw_index",
    "rijstrook_rijbaan",
    "aantal_geleverde_tijdvakken",
    "aantal_volledige_uurvakken",
    "aantal_uurvakken_intensiteit_bruikbaar",
    "aantal_uurvakken_snelheid_bruikbaar",
    "som_uurintensiteit",
    "gemiddelde_uurintensiteit",
    "gemiddelde_snelheid_ongewogen",
    "snelheid_gewogen_teller",
    "snelheid_gewicht",
    "gemiddelde_snelheid_gewogen",
    "dekking_intensiteit_pct",
    "dekking_snelheid_pct",
    "aantal_datafouten",
    "aantal_technische_uitsluitingen",
)

DAILY_CATEGORY_COLUMNS = (
    "meetdatum",
    "meetjaar",
    "meetmaand",
    "iso_week",
    "weekdag_iso",
    "id_meetlocatie",
    "ndw_index",
    "rijstrook_rijbaan",
    "voertuigcategorie",
    "aantal_geleverde_tijdvakken",
    "aantal_uurvakken_intensiteit_bruikbaar",
    "som_uurintensiteit",
    "gemiddelde_uurintensiteit",
    "gemiddelde_snelheid_ongewogen",
    "snelheid_gewogen_teller",
    "snelheid_gewicht",
    "dekking_intensiteit_pct",
    "dekking_snelheid_pct",
)

DAILY_QUALITY_COLUMNS = (
    "meetdatum",
    "aantal_geleverde_tijdvakken",
    "aantal_volledige_uurvakken",
    "aantal_intensiteit_bruikbaar",
    "aantal_snelheid_bruikbaar",
    "aantal_zonder_meting",
    "aantal_gedeeltelijke_metingen",
    "aantal_datafouten",
    "aantal_technische_uitsluitingen",
    "dekking_intensiteit_pct",
    "dekking_snelheid_pct",
)


def measure_conditions() -> dict[str, Column]:
    """Row predicates of the daily measures.

    full: a full hour; flow/speed: full and usable for that measure;
    weighted: speed-usable full hour with a positive observation count.
    """
    full = F.coalesce(F.col("is_volledig_uur"), F.lit(False))
    flow = full & F.coalesce(F.col("intensiteit_bruikbaar"), F.lit(False))
    speed = full & F.coalesce(F.col("snelheid_bruikbaar"), F.lit(False))
    weighted = speed & F.coalesce(F.col("waarnemingen_snelheid") > 0, F.lit(False))
    return {"full": full, "flow": flow, "speed": speed, "weighted": weighted}


def weighted_speed_parts(weighted: Column) -> dict[str, Column]:
    """Numerator and weight of the observation-weighted speed.

    The speed is the weighted mean speed, falling back to the plain mean; the
    weight is the number of speed observations. Products are summed at their
    full scale and only the sum is brought to six decimals.
    """
    speed = F.coalesce(F.col("gewogen_gem_snelheid"), F.col("gem_snelheid"))
    return {
        "snelheid_gewogen_teller": sum_where(weighted, speed * F.col("waarnemingen_snelheid")).cast("decimal(38,6)"),
        "snelheid_gewicht": sum_where(weighted, F.col("waarnemingen_snelheid")),
    }


def filtered_measures(c: dict[str, Column]) -> list[Column]:
    """Counts, sums and plain means over full, usable hours."""
    return [
        count_where(c["full"]).alias("aantal_volledige_uurvakken"),
        count_where(c["flow"]).alias("aantal_uurvakken_intensiteit_bruikbaar"),
        count_where(c["speed"]).alias("aantal_uurvakken_snelheid_bruikbaar"),
        sum_where(c["flow"], F.col("gem_intensiteit")).alias("som_uurintensiteit"),
        sum_where(c["speed"], F.col("gem_snelheid")).alias("_som_snelheid"),
        *(v.alias(k) for k, v in weighted_speed_parts(c["weighted"]).items()),
    ]


def _finish_means(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "gemiddelde_uurintensiteit": exact_mean(F.col("som_uurintensiteit"), F.col("aantal_uurvakken_intensiteit_bruikbaar")),
            "gemiddelde_snelheid_ongewogen": exact_mean(F.col("_som_snelheid"), F.col("aantal_uurvakken_snelheid_bruikbaar")),
            "gemiddelde_snelheid_gewogen": F.round(
                F.try_divide(F.col("snelheid_gewogen_teller"), F.when(F.col("snelheid_gewicht") != 0, F.col("snelheid_gewicht"))), 6
            ).cast("decimal(18,6)"),
            "dekking_intensiteit_pct": percentage(F.col("aantal_uurvakken_intensiteit_bruikbaar"), F.col("aantal_volledige_uurvakken")),
            "dekking_snelheid_pct": percentage(F.col("aantal_uurvakken_snelheid_bruikbaar"), F.col("aantal_volledige_uurvakken")),
            **calendar_columns("meetdatum"),
        }
    )


def daily_totals(fact: DataFrame, key: Sequence[str] = DAILY_TOTAL_KEY) -> DataFrame:
    """Total-traffic KPIs per date, site, index and lane; a NULL lane is a group of its own."""
    c = measure_conditions()
    status = F.col("kwaliteitsstatus")
    agg = fact.where(F.col("is_totaalverkeer")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("aantal_geleverde_tijdvakken"),
        *filtered_measures(c),
        count_where(status == "datafout").alias("aantal_datafouten"),
        count_where(status == "technisch_uitgesloten").alias("aantal_technische_uitsluitingen"),
    )
    return _finish_means(agg).select(*DAILY_TOTAL_COLUMNS)


def daily_by_category(fact: DataFrame) -> DataFrame:
    """KPIs per date, site, index, lane and vehicle category other than the total.

    Categories overlap (length classes), so they are never added together.
    """
    c = measure_conditions()
    rows = fact.where(F.col("voertuigcategorie").isNotNull() & ~F.col("is_totaalverkeer"))
    agg = rows.groupBy(*DAILY_CATEGORY_KEY).agg(F.count(F.lit(1)).alias("aantal_geleverde_tijdvakken"), *filtered_measures(c))
    return _finish_means(agg).select(*DAILY_CATEGORY_COLUMNS)


def direction_daily_kpis(fact: DataFrame) -> DataFrame:
    """KPIs per date, site, driving direction and vehicle category, over all lanes and indexes.

    ``fact`` carries the payload fields :data:`DIRECTION_FIELDS` as text; a spread
    that is negative or no number counts as missing.
    """
    c = measure_conditions()

    def spread(condition: Column, field: str) -> Column:
        valid = condition & is_number(F.col(field)) & ~is_negative(F.col(field))
        return F.when(valid, F.col(field).try_cast("decimal(24,12)"))

    spreads = {"intensiteit": spread(c["flow"], "spreiding_intensiteit"), "snelheid": spread(c["speed"], "spreiding_snelheid")}
    agg = fact.where(F.col("voertuigcategorie").isNotNull()).groupBy(*DIRECTION_KEY).agg(
        F.count(F.lit(1)).alias("aantal_geleverde_tijdvakken"),
        *filtered_measures(c),
        *(F.sum(value).alias(f"_som_{name}_spreiding") for name, value in spreads.items()),
        *(F.count(value).alias(f"_n_{name}_spreiding") for name, value in spreads.items()),
    )
    means = {f"gemiddelde_spreiding_{name}": exact_mean(F.col(f"_som_{name}_spreiding"), F.col(f"_n_{name}_spreiding")) for name in spreads}
    return _finish_means(agg).withColumns(means).select(
        *DIRECTION_KEY, "aantal_geleverde_tijdvakken", "som_uurintensiteit", "gemiddelde_uurintensiteit", "gemiddelde_snelheid_ongewogen",
        "gemiddelde_snelheid_gewogen", *means, "dekking_intensiteit_pct", "dekking_snelheid_pct")


def daily_quality(fact: DataFrame) -> DataFrame:
    """Network data-quality summary per date for total traffic.

    Usable counts here include periods of any length, and coverage divides
    them by all delivered periods.
    """
    status = F.col("kwaliteitsstatus")
    agg = fact.where(F.col("is_totaalverkeer")).groupBy("meetdatum").agg(
        F.count(F.lit(1)).alias("aantal_geleverde_tijdvakken"),
        count_where(F.col("is_volledig_uur")).alias("aantal_volledige_uurvakken"),
        count_where(F.col("intensiteit_bruikbaar")).alias("aantal_intensiteit_bruikbaar"),
        count_where(F.col("snelheid_bruikbaar")).alias("aantal_snelheid_bruikbaar"),
        count_where(status == "geen_meting").alias("aantal_zonder_meting"),
        count_where(status == "gedeeltelijke_meting").alias("aantal_gedeeltelijke_metingen"),
        count_where(status == "datafout").alias("aantal_datafouten"),
        count_where(status == "technisch_uitgesloten").alias("aantal_technische_uitsluitingen"),
    )
    agg = agg.withColumns(
        {
            "dekking_intensiteit_pct": percentage(F.col("aantal_intensiteit_bruikbaar"), F.col("aantal_geleverde_tijdvakken")),
            "dekking_snelheid_pct": percentage(F.col("aantal_snelheid_bruikbaar"), F.col("aantal_geleverde_tijdvakken")),
        }
    )
    return agg.select(*DAILY_QUALITY_COLUMNS)


DAILY_TOTALS_SQL = layer_sql("SELECT * FROM daily_totals")
DAILY_BY_CATEGORY_SQL = layer_sql("SELECT * FROM daily_by_category")
DAILY_QUALITY_SQL = layer_sql("SELECT * FROM daily_quality")
DIRECTION_DAILY_KPIS_SQL = layer_sql(
    """, texts AS (
  SELECT m.*, nullif(trim(r.source_payload['rijrichting'], ' '), '') AS rijrichting,
    CASE WHEN try_cast(trim(r.source_payload['spreiding_intensiteit'], ' ') AS DECIMAL(24,12)) >= 0
         THEN cast(trim(r.source_payload['spreiding_intensiteit'], ' ') AS DECIMAL(24,12)) END AS sf,
    CASE WHEN try_cast(trim(r.source_payload['spreiding_snelheid'], ' ') AS DECIMAL(24,12)) >= 0
         THEN cast(trim(r.source_payload['spreiding_snelheid'], ' ') AS DECIMAL(24,12)) END AS ss
  FROM measured m JOIN raw_once r USING (batch_id, source_row_number)
)
SELECT meetdatum, id_meetlocatie, rijrichting, voertuigcategorie, count(*) AS aantal_geleverde_tijdvakken,
  sum(gem_intensiteit) FILTER (WHERE f_flow) AS som_uurintensiteit,
  cast(round(avg(gem_intensiteit) FILTER (WHERE f_flow), 6) AS DECIMAL(38,6)) AS gemiddelde_uurintensiteit,
  cast(round(avg(gem_snelheid) FILTER (WHERE f_speed), 6) AS DECIMAL(38,6)) AS gemiddelde_snelheid_ongewogen,
  cast(round(cast(sum(coalesce(gewogen_gem_snelheid, gem_snelheid) * waarnemingen_snelheid) FILTER (WHERE f_weighted) AS DOUBLE)
        / cast(sum(waarnemingen_snelheid) FILTER (WHERE f_weighted) AS DOUBLE), 6) AS DECIMAL(38,6)) AS gemiddelde_snelheid_gewogen,
  cast(round(avg(sf) FILTER (WHERE f_flow), 6) AS DECIMAL(38,6)) AS gemiddelde_spreiding_intensiteit,
  cast(round(avg(ss) FILTER (WHERE f_speed), 6) AS DECIMAL(38,6)) AS gemiddelde_spreiding_snelheid,
  cast((20000 * count(*) FILTER (WHERE f_flow) + count(*) FILTER (WHERE f_full)) // (2 * nullif(count(*) FILTER (WHERE f_full), 0)) / 100.0 AS DECIMAL(5,2)) AS dekking_intensiteit_pct,
  cast((20000 * count(*) FILTER (WHERE f_speed) + count(*) FILTER (WHERE f_full)) // (2 * nullif(count(*) FILTER (WHERE f_full), 0)) / 100.0 AS DECIMAL(5,2)) AS dekking_snelheid_pct
FROM texts WHERE voertuigcategorie IS NOT NULL GROUP BY meetdatum, id_meetlocatie, rijrichting, voertuigcategorie"""
)

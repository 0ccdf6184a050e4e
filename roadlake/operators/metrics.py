"""Dashboard metrics over the gold tables, at a grain the caller chooses.

Metrics are roll-ups of additive parts stored in the daily tables: flow sums,
weighted-speed numerators and weights, and hour counts. A ratio is always
computed from summed parts, never by averaging daily ratios, so any grain
gives the same answer as aggregating the hourly fact directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.columns import month_start, ratio_double
from roadlake.operators.sql import layer_sql

# Rows returned by a dashboard query at most.
DASHBOARD_ROW_CAP = 5000


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("maand", month_start("meetdatum"))


def total_flow(col: str = "som_uurintensiteit") -> Column:
    return F.sum(col).cast("decimal(38,6)")


def weighted_speed(teller: str = "snelheid_gewogen_teller", gewicht: str = "snelheid_gewicht") -> Column:
    """Summed numerator over summed weight, as double; NULL without weight."""
    return ratio_double(F.sum(teller), F.sum(gewicht))


def flow_coverage(usable: str = "aantal_uurvakken_intensiteit_bruikbaar", full: str = "aantal_volledige_uurvakken") -> Column:
    """100 x usable full hours / delivered full hours, as unrounded double."""
    return ratio_double(F.sum(usable) * F.lit(100), F.sum(full))


# Named metrics of the gold tables: each builds an aggregate Column. Ratios
# divide summed parts, so they hold at any grain.
METRICS = {
    "daily_totals": {
        "totale_uurintensiteit": lambda: total_flow(),
        "snelheid_teller": lambda: F.sum("snelheid_gewogen_teller").cast("decimal(38,6)"),
        "snelheid_gewicht": lambda: F.sum("snelheid_gewicht").cast("decimal(38,6)"),
        "gewogen_snelheid": lambda: weighted_speed(),
        "volledige_uren": lambda: F.sum("aantal_volledige_uurvakken").cast("bigint"),
        "dekking_intensiteit": lambda: flow_coverage(),
        "dekking_snelheid": lambda: flow_coverage("aantal_uurvakken_snelheid_bruikbaar"),
    },
    "daily_by_category": {
        "uurintensiteit": lambda: total_flow(),
        "snelheid_teller": lambda: F.sum("snelheid_gewogen_teller").cast("decimal(38,6)"),
        "snelheid_gewicht": lambda: F.sum("snelheid_gewicht").cast("decimal(38,6)"),
        "gewogen_snelheid": lambda: weighted_speed(),
    },
    "daily_quality": {
        "geleverde_tijdvakken": lambda: F.sum("aantal_geleverde_tijdvakken").cast("bigint"),
        "datafouten": lambda: F.sum("aantal_datafouten").cast("bigint"),
        "technische_uitsluitingen": lambda: F.sum("aantal_technische_uitsluitingen").cast("bigint"),
    },
    "hourly_fact": {
        "aantal_uurrecords": lambda: F.count_distinct("gold_record_id"),
    },
}


def metric_frame(
    df: DataFrame,
    table: str,
    names: Sequence[str],
    dims: Sequence[str] = (),
    where: Column | None = None,
    order: Sequence[str | Column] = (),
    limit: int | None = None,
) -> DataFrame:
    """Any metrics of one gold table, filtered, grouped by ``dims`` (``maand``
    is derived from ``meetdatum``), sorted and, with a ``limit``, capped: one aggregation.

    Category metrics are always grouped by category, because categories overlap.
    """
    available = METRICS[table]
    rows = df.where(where) if where is not None else df
    if "maand" in dims and "maand" not in rows.columns:
        rows = _with_month(rows)
    dims = list(dims)
    if table == "daily_by_category" and "voertuigcategorie" not in dims:
        dims.insert(0, "voertuigcategorie")
    out = rows.groupBy(*dims).agg(*(available[n]().alias(n) for n in names))
    if order:
        out = out.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def metric_hourly_records(fact: DataFrame, dims: Sequence[str] = ("id_meetlocatie", "maand")) -> DataFrame:
    """Exact number of distinct current hourly records per group."""
    return _with_month(fact).groupBy(*dims).agg(F.count_distinct("gold_record_id").alias("aantal_uurrecords"))


def metric_total_flow(totals: DataFrame, dims: Sequence[str] = ("id_meetlocatie", "maand")) -> DataFrame:
    return _with_month(totals).groupBy(*dims).agg(total_flow().alias("totale_uurintensiteit"))


def metric_weighted_speed(totals: DataFrame, dims: Sequence[str] = ("id_meetlocatie", "maand")) -> DataFrame:
    return _with_month(totals).groupBy(*dims).agg(
        F.sum("snelheid_gewogen_teller").cast("decimal(38,6)").alias("snelheid_teller"),
        F.sum("snelheid_gewicht").cast("decimal(38,6)").alias("snelheid_gewicht"),
        weighted_speed().alias("gewogen_snelheid"),
    )


def metric_coverage(totals: DataFrame, dims: Sequence[str] = ("id_meetlocatie", "maand")) -> DataFrame:
    return _with_month(totals).groupBy(*dims).agg(
        F.sum("aantal_volledige_uurvakken").cast("bigint").alias("volledige_uren"),
        flow_coverage().alias("dekking_intensiteit"),
        flow_coverage("aantal_uurvakken_snelheid_bruikbaar").alias("dekking_snelheid"),
    )


def metric_category(by_category: DataFrame, dims: Sequence[str] = ("maand",)) -> DataFrame:
    """Flow and weighted speed per vehicle category; categories overlap, so the
    category is always a grouping column and no cross-category total is given."""
    return _with_month(by_category).groupBy("voertuigcategorie", *dims).agg(
        total_flow().alias("uurintensiteit"),
        F.sum("snelheid_gewogen_teller").cast("decimal(38,6)").alias("snelheid_teller"),
        F.sum("snelheid_gewicht").cast("decimal(38,6)").alias("snelheid_gewicht"),
        weighted_speed().alias("gewogen_snelheid"),
    )


def metric_quality(quality: DataFrame, dims: Sequence[str] = ("maand",)) -> DataFrame:
    return _with_month(quality).groupBy(*dims).agg(
        F.sum("aantal_geleverde_tijdvakken").cast("bigint").alias("geleverde_tijdvakken"),
        F.sum("aantal_datafouten").cast("bigint").alias("datafouten"),
        F.sum("aantal_technische_uitsluitingen").cast("bigint").alias("technische_uitsluitingen"),
    )


def metric_query(
    totals: DataFrame,
    site: str,
    lane: str,
    limit: int = DASHBOARD_ROW_CAP,
) -> DataFrame:
    """Daily flow, weighted speed and flow coverage of one site and lane, all
    indexes together, sorted by date and capped like a dashboard result."""
    rows = totals.where((F.col("id_meetlocatie") == site) & (F.col("rijstrook_rijbaan") == lane))
    daily = rows.groupBy("meetdatum").agg(
        total_flow().alias("totale_uurintensiteit"),
        weighted_speed().alias("gewogen_snelheid"),
        flow_coverage().alias("dekking_intensiteit"),
    )
    return daily.orderBy("meetdatum").limit(limit)


def flow_rollup(totals: DataFrame) -> DataFrame:
    """Flow and weighted speed at site-lane-month, site-month, month and overall grain at once.

    A rollup is one aggregation over an expanded input; every coarser row
    equals the sum of the parts of its finer rows.
    """
    grains = F.when(F.grouping_id() == 0, "site_lane").when(F.grouping_id() == 1, "site").when(
        F.grouping_id() == 3, "month"
    ).otherwise("all")
    out = _with_month(totals).rollup("maand", "id_meetlocatie", "rijstrook_rijbaan").agg(
        total_flow().alias("totale_uurintensiteit"),
        weighted_speed().alias("gewogen_snelheid"),
        grains.alias("grain"),
    )
    return out.select("grain", "maand", "id_meetlocatie", "rijstrook_rijbaan", "totale_uurintensiteit", "gewogen_snelheid")


def network_weekly_kpis(totals: DataFrame) -> DataFrame:
    """Network totals per ISO week (ISO week-based year, so 2024-12-30 is 2025-W01)."""
    weekly = totals.withColumns(
        {
            "iso_jaar": F.expr("extract(YEAROFWEEK FROM meetdatum)").cast("int"),
            "iso_week": F.weekofyear("meetdatum").cast("int"),
        }
    )
    return weekly.groupBy("iso_jaar", "iso_week").agg(
        total_flow().alias("totale_uurintensiteit"),
        weighted_speed().alias("gewogen_snelheid"),
        flow_coverage().alias("dekking_intensiteit"),
        F.count_distinct("id_meetlocatie").alias("sites"),
    )


def busiest_sites_monthly(totals: DataFrame, top: int = 10) -> DataFrame:
    """Top sites by total flow per month; ties broken by site id.

    The ranking window has one row per site and month, and the top-k filter is
    planned as a partial limit before the shuffle.
    """
    monthly = (
        _with_month(totals.where(F.col("id_meetlocatie").isNotNull()))
        .groupBy("maand", "id_meetlocatie")
        .agg(total_flow().alias("flow"))
        .where(F.col("flow").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("maand").orderBy(F.col("flow").desc(), F.col("id_meetlocatie").asc()))
    ranked = monthly.withColumn("site_rank", rank).where(F.col("site_rank") <= top)
    return ranked.select("maand", "site_rank", "id_meetlocatie", "flow")


METRIC_HOURLY_RECORDS_SQL = layer_sql(
    """SELECT id_meetlocatie, date_trunc('month', meetdatum)::DATE AS maand, count(DISTINCT gold_record_id) AS aantal_uurrecords
       FROM fact_flags GROUP BY ALL"""
)

METRIC_TOTAL_FLOW_SQL = layer_sql(
    """SELECT id_meetlocatie, date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS totale_uurintensiteit
       FROM daily_totals GROUP BY ALL"""
)

METRIC_WEIGHTED_SPEED_SQL = layer_sql(
    """SELECT id_meetlocatie, date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(snelheid_gewogen_teller) AS DECIMAL(38,6)) AS snelheid_teller,
         cast(sum(snelheid_gewicht) AS DECIMAL(38,6)) AS snelheid_gewicht,
         cast(sum(snelheid_gewogen_teller) AS DOUBLE) / nullif(cast(sum(snelheid_gewicht) AS DOUBLE), 0) AS gewogen_snelheid
       FROM daily_totals GROUP BY ALL"""
)

METRIC_COVERAGE_SQL = layer_sql(
    """SELECT id_meetlocatie, date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(aantal_volledige_uurvakken) AS BIGINT) AS volledige_uren,
         100.0 * sum(aantal_uurvakken_intensiteit_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_intensiteit,
         100.0 * sum(aantal_uurvakken_snelheid_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_snelheid
       FROM daily_totals GROUP BY ALL"""
)

METRIC_CATEGORY_SQL = layer_sql(
    """SELECT voertuigcategorie, date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS uurintensiteit,
         cast(sum(snelheid_gewogen_teller) AS DECIMAL(38,6)) AS snelheid_teller,
         cast(sum(snelheid_gewicht) AS DECIMAL(38,6)) AS snelheid_gewicht,
         cast(sum(snelheid_gewogen_teller) AS DOUBLE) / nullif(cast(sum(snelheid_gewicht) AS DOUBLE), 0) AS gewogen_snelheid
       FROM daily_by_category GROUP BY ALL"""
)

METRIC_QUALITY_SQL = layer_sql(
    """SELECT date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(aantal_geleverde_tijdvakken) AS BIGINT) AS geleverde_tijdvakken,
         cast(sum(aantal_datafouten) AS BIGINT) AS datafouten,
         cast(sum(aantal_technische_uitsluitingen) AS BIGINT) AS technische_uitsluitingen
       FROM daily_quality GROUP BY ALL"""
)

METRIC_QUERY_SQL = layer_sql(
    """SELECT meetdatum,
         cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS totale_uurintensiteit,
         cast(sum(snelheid_gewogen_teller) AS DOUBLE) / nullif(cast(sum(snelheid_gewicht) AS DOUBLE), 0) AS gewogen_snelheid,
         100.0 * sum(aantal_uurvakken_intensiteit_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_intensiteit
       FROM daily_totals WHERE id_meetlocatie = 'MX00_HUB_0001ra' AND rijstrook_rijbaan = 'lane1'
       GROUP BY meetdatum ORDER BY meetdatum LIMIT 5000"""
)

FLOW_ROLLUP_SQL = layer_sql(
    """SELECT CASE grouping(date_trunc('month', meetdatum)::DATE, id_meetlocatie, rijstrook_rijbaan)
                WHEN 0 THEN 'site_lane' WHEN 1 THEN 'site' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
         date_trunc('month', meetdatum)::DATE AS maand, id_meetlocatie, rijstrook_rijbaan,
         cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS totale_uurintensiteit,
         cast(sum(snelheid_gewogen_teller) AS DOUBLE) / nullif(cast(sum(snelheid_gewicht) AS DOUBLE), 0) AS gewogen_snelheid
       FROM daily_totals
       GROUP BY ROLLUP (date_trunc('month', meetdatum)::DATE, id_meetlocatie, rijstrook_rijbaan)"""
)

NETWORK_WEEKLY_KPIS_SQL = layer_sql(
    """SELECT cast(isoyear(meetdatum) AS INTEGER) AS iso_jaar, cast(week(meetdatum) AS INTEGER) AS iso_week,
         cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS totale_uurintensiteit,
         cast(sum(snelheid_gewogen_teller) AS DOUBLE) / nullif(cast(sum(snelheid_gewicht) AS DOUBLE), 0) AS gewogen_snelheid,
         100.0 * sum(aantal_uurvakken_intensiteit_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_intensiteit,
         count(DISTINCT id_meetlocatie) AS sites
       FROM daily_totals GROUP BY ALL"""
)

BUSIEST_SITES_MONTHLY_SQL = layer_sql(
    """, monthly AS (
         SELECT date_trunc('month', meetdatum)::DATE AS maand, id_meetlocatie, cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS flow
         FROM daily_totals WHERE id_meetlocatie IS NOT NULL GROUP BY ALL HAVING sum(som_uurintensiteit) IS NOT NULL
       ), site_ranked AS (
         SELECT *, cast(row_number() OVER (PARTITION BY maand ORDER BY flow DESC, id_meetlocatie COLLATE "C" ASC) AS INTEGER) AS site_rank
         FROM monthly
       )
       SELECT maand, site_rank, id_meetlocatie, flow FROM site_ranked WHERE site_rank <= 10"""
)

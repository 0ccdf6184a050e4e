"""Traffic analyses over the gold tables: profiles, trends, shares, outages,
correlations and anomalies.

Windows here partition either daily-table series, whose length is bounded by
the number of calendar days, or fact series at a fixed weekday and hour,
bounded by the number of weeks; neither can grow with the data volume.
Unbounded groups (a busy site over all time) are only aggregated with
partial aggregation before the shuffle, or ranked with a partial top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.columns import month_start, ratio_double
from roadlake.operators.sql import layer_sql

SERIES = ("id_meetlocatie", "ndw_index", "rijstrook_rijbaan")


def _usable_total_hours(fact: DataFrame, flow: bool = False, speed: bool = False) -> DataFrame:
    cond = F.col("is_totaalverkeer") & F.col("is_volledig_uur")
    if flow:
        cond = cond & F.col("intensiteit_bruikbaar")
    if speed:
        cond = cond & F.col("snelheid_bruikbaar")
    return fact.where(cond)


def _weighted_speed_parts() -> tuple[Column, Column]:
    w_ok = F.col("snelheid_bruikbaar") & (F.col("waarnemingen_snelheid") > 0)
    speed = F.coalesce(F.col("gewogen_gem_snelheid"), F.col("gem_snelheid"))
    return (
        F.sum(F.when(w_ok, speed * F.col("waarnemingen_snelheid"))),
        F.sum(F.when(w_ok, F.col("waarnemingen_snelheid"))),
    )


def hour_of_day_profile(fact: DataFrame) -> DataFrame:
    """Mean flow and weighted speed of total traffic per site, index and hour of day."""
    teller, gewicht = _weighted_speed_parts()
    flow_ok = F.col("intensiteit_bruikbaar")
    return _usable_total_hours(fact).groupBy("id_meetlocatie", "ndw_index", "meetuur").agg(
        F.count_if(flow_ok).alias("flow_hours"),
        F.avg(F.when(flow_ok, F.col("gem_intensiteit")).cast("double")).alias("mean_flow"),
        gewicht.cast("decimal(38,6)").alias("speed_weight"),
        ratio_double(teller, gewicht).alias("weighted_speed"),
    )


def weekday_profile(totals: DataFrame) -> DataFrame:
    """Mean and largest daily total flow per site and ISO weekday."""
    days = (
        totals.where(F.col("id_meetlocatie").isNotNull())
        .groupBy("id_meetlocatie", "meetdatum")
        .agg(F.sum("som_uurintensiteit").cast("decimal(38,6)").alias("day_flow"))
        .where(F.col("day_flow").isNotNull())
        .withColumn("weekdag_iso", (F.weekday("meetdatum") + 1).cast("smallint"))
    )
    return days.groupBy("id_meetlocatie", "weekdag_iso").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("day_flow").cast("double")).alias("mean_day_flow"),
        F.max("day_flow").alias("max_day_flow"),
    )


def rolling_7day_flow(totals: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day flow of each series on each of its dates.

    The frame is a range over the day number, so missing dates add nothing
    rather than shifting the window by rows.
    """
    day = F.unix_date("meetdatum")
    w = Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-6, 0)
    return totals.select(
        *SERIES,
        "meetdatum",
        F.sum("som_uurintensiteit").over(w).cast("decimal(38,6)").alias("flow_7d"),
        F.count("som_uurintensiteit").over(w).alias("days_7d"),
    )


def day_over_day_change(totals: DataFrame) -> DataFrame:
    """Daily flow against the series' previous delivered date."""
    w = Window.partitionBy(*SERIES).orderBy("meetdatum")
    prev_date = F.lag("meetdatum").over(w)
    prev_flow = F.lag("som_uurintensiteit").over(w)
    out = totals.select(
        *SERIES,
        "meetdatum",
        F.col("som_uurintensiteit").alias("flow"),
        prev_date.alias("prev_meetdatum"),
        prev_flow.alias("prev_flow"),
    )
    return out.withColumns(
        {
            "flow_change": (F.col("flow") - F.col("prev_flow")).cast("decimal(29,6)"),
            "gap_days": F.datediff("meetdatum", "prev_meetdatum").cast("int"),
        }
    )


def lowest_speed_hours(fact: DataFrame, top: int = 5) -> DataFrame:
    """The slowest usable total-traffic hours per site (a partial top-k runs before the shuffle)."""
    rows = _usable_total_hours(fact, speed=True).where(F.col("id_meetlocatie").isNotNull())
    order = (
        F.col("gem_snelheid").asc(),
        F.col("start_meetperiode").asc(),
        F.col("ndw_index").asc(),
        F.col("rijstrook_rijbaan").asc_nulls_first(),
        F.col("eind_meetperiode").asc(),
    )
    ranked = rows.withColumn("hour_rank", F.row_number().over(Window.partitionBy("id_meetlocatie").orderBy(*order)))
    return ranked.where(F.col("hour_rank") <= top).select(
        "id_meetlocatie", "hour_rank", "ndw_index", "rijstrook_rijbaan", "start_meetperiode", "gem_snelheid"
    )


def category_share(by_category: DataFrame, totals: DataFrame) -> DataFrame:
    """Share of each category in the day's total flow of the same site, index and lane."""
    t = totals.select(
        F.col("meetdatum").alias("_d"),
        F.col("id_meetlocatie").alias("_s"),
        F.col("ndw_index").alias("_i"),
        F.col("rijstrook_rijbaan").alias("_l"),
        F.col("som_uurintensiteit").alias("total_flow"),
    )
    cond = (
        (F.col("meetdatum") == F.col("_d"))
        & F.col("id_meetlocatie").eqNullSafe(F.col("_s"))
        & F.col("ndw_index").eqNullSafe(F.col("_i"))
        & F.col("rijstrook_rijbaan").eqNullSafe(F.col("_l"))
    )
    joined = by_category.join(t, cond, "left")
    return joined.select(
        "meetdatum",
        "id_meetlocatie",
        "ndw_index",
        "rijstrook_rijbaan",
        "voertuigcategorie",
        F.col("som_uurintensiteit").alias("category_flow"),
        "total_flow",
        ratio_double(F.col("som_uurintensiteit"), F.col("total_flow")).alias("share"),
    )


def lane_share(totals: DataFrame) -> DataFrame:
    """Share of each lane in the day's flow of its site and index."""
    w = Window.partitionBy("meetdatum", "id_meetlocatie", "ndw_index")
    site_flow = F.sum("som_uurintensiteit").over(w).cast("decimal(38,6)")
    out = totals.select(
        "meetdatum",
        "id_meetlocatie",
        "ndw_index",
        "rijstrook_rijbaan",
        F.col("som_uurintensiteit").alias("lane_flow"),
        site_flow.alias("site_flow"),
    )
    return out.withColumn("share", ratio_double(F.col("lane_flow"), F.col("site_flow")))


def _slot_index(ts: Column) -> Column:
    """Whole clock hours since 1970-01-01 of a zone-less timestamp."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts).cast("bigint")


def _slot_time(idx: Column) -> Column:
    day = F.date_from_unix_date(F.floor(idx / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.pmod(idx, F.lit(24)).cast("int"))


def outage_intervals(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours without a usable flow, per series.

    The span of a series runs from its first to its last row start hour. Two
    virtual good slots just outside the span turn every outage, including
    leading and trailing ones and a series without any good hour, into a gap
    between consecutive good slots, found with one ``lag``. Only good hours
    are materialised, never the empty ones.
    """
    rows = fact.where(F.col("is_totaalverkeer") & F.col("start_meetperiode").isNotNull()).withColumn(
        "_slot", _slot_index(F.col("start_meetperiode"))
    )
    span = rows.groupBy(*SERIES).agg(F.min("_slot").alias("_first"), F.max("_slot").alias("_last"))
    good = rows.where(F.col("is_volledig_uur") & F.col("intensiteit_bruikbaar")).select(*SERIES, "_slot").distinct()
    bounds = span.select(*SERIES, (F.col("_first") - 1).alias("_slot")).unionByName(
        span.select(*SERIES, (F.col("_last") + 1).alias("_slot"))
    )
    slots = good.unionByName(bounds)
    w = Window.partitionBy(*SERIES).orderBy("_slot")
    gaps = slots.withColumn("_prev", F.lag("_slot").over(w)).where(F.col("_slot") - F.col("_prev") > 1)
    return gaps.select(
        *SERIES,
        _slot_time(F.col("_prev") + 1).alias("outage_start"),
        (F.col("_slot") - F.col("_prev") - 1).cast("bigint").alias("outage_hours"),
    )


def speed_flow_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of hourly flow and mean speed per site.

    Built from the population covariance and variances (numerically stable
    merges); NULL with fewer than two rows or a constant measure.
    """
    rows = _usable_total_hours(fact, flow=True, speed=True).where(F.col("id_meetlocatie").isNotNull())
    x, y = F.col("gem_intensiteit").cast("double"), F.col("gem_snelheid").cast("double")
    out = rows.groupBy("id_meetlocatie").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return out.select("id_meetlocatie", "n", F.when(ok, r).alias("correlation"))


def speed_flow_regression(fact: DataFrame) -> DataFrame:
    """Least-squares line of mean speed against flow per site, with R^2.

    Slope and intercept come from the population covariance and variance,
    which Spark accumulates with numerically stable merges.
    """
    rows = _usable_total_hours(fact, flow=True, speed=True).where(F.col("id_meetlocatie").isNotNull())
    x, y = F.col("gem_intensiteit").cast("double"), F.col("gem_snelheid").cast("double")
    agg = rows.groupBy("id_meetlocatie").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fit, F.try_divide(F.col("_cxy"), F.col("_vx")))
    r2 = F.when(fit & (F.col("_vy") > 0), F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")))
    out = agg.withColumn("slope", slope)
    return out.select(
        "id_meetlocatie",
        "n",
        "slope",
        F.when(fit, F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


def neighbour_flow_balance(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly flow of each site and of the next one down the road, over the hours and lanes that both measured."""
    usable = fact.where(F.col("is_totaalverkeer") & F.col("is_volledig_uur") & F.col("intensiteit_bruikbaar"))
    place = ("ndw_index", "rijstrook_rijbaan", "start_meetperiode")
    pairs = registry.where(F.col("opvolger") != F.col("id_meetlocatie")).select("id_meetlocatie", "opvolger")
    own = usable.select("id_meetlocatie", *place, F.col("gem_intensiteit").alias("flow")).join(pairs, "id_meetlocatie")
    following = usable.select(F.col("id_meetlocatie").alias("_site"), *(F.col(c).alias(f"_{c}") for c in place), F.col("gem_intensiteit").alias("_flow"))
    matched = own.join(
        following,
        (F.col("opvolger") == F.col("_site")) & (F.col("start_meetperiode") == F.col("_start_meetperiode"))
        & F.col("ndw_index").eqNullSafe(F.col("_ndw_index")) & F.col("rijstrook_rijbaan").eqNullSafe(F.col("_rijstrook_rijbaan")))
    sums = matched.groupBy("id_meetlocatie", "opvolger", F.to_date(month_start("start_meetperiode")).alias("maand")).agg(
        F.count("*").alias("hours"), F.sum("flow").cast("decimal(28,6)").alias("site_flow"), F.sum("_flow").cast("decimal(28,6)").alias("next_flow"))
    return sums.withColumn("ratio", ratio_double(F.col("next_flow"), F.col("site_flow")))


def flow_anomalies(fact: DataFrame, min_rows: int = 8, threshold: float = 3.0) -> DataFrame:
    """Usable hourly flows more than ``threshold`` population standard deviations
    from their series' mean at the same ISO weekday and hour."""
    rows = _usable_total_hours(fact, flow=True).withColumn("_wd", F.weekday("meetdatum"))
    w = Window.partitionBy(*SERIES, "_wd", "meetuur")
    x = F.col("gem_intensiteit").cast("double")
    stats = rows.withColumns(
        {"_n": F.count(F.lit(1)).over(w), "_m": F.avg(x).over(w), "_s": F.stddev_pop(x).over(w)}
    )
    z = F.try_divide(x - F.col("_m"), F.col("_s"))
    flagged = stats.where((F.col("_n") >= min_rows) & (F.col("_s") > 0) & (F.abs(x - F.col("_m")) > threshold * F.col("_s")))
    return flagged.select(
        "id_meetlocatie",
        "ndw_index",
        "start_meetperiode",
        "eind_meetperiode",
        "rijstrook_rijbaan",
        "voertuigcategorie",
        "gem_intensiteit",
        z.alias("z"),
    )


HOUR_OF_DAY_PROFILE_SQL = layer_sql(
    """SELECT id_meetlocatie, ndw_index, meetuur,
         count(*) FILTER (WHERE intensiteit_bruikbaar) AS flow_hours,
         avg(cast(gem_intensiteit AS DOUBLE)) FILTER (WHERE intensiteit_bruikbaar) AS mean_flow,
         cast(sum(waarnemingen_snelheid) FILTER (WHERE snelheid_bruikbaar AND waarnemingen_snelheid > 0) AS DECIMAL(38,6)) AS speed_weight,
         cast(sum(coalesce(gewogen_gem_snelheid, gem_snelheid) * waarnemingen_snelheid) FILTER (WHERE snelheid_bruikbaar AND waarnemingen_snelheid > 0) AS DOUBLE)
           / nullif(cast(sum(waarnemingen_snelheid) FILTER (WHERE snelheid_bruikbaar AND waarnemingen_snelheid > 0) AS DOUBLE), 0) AS weighted_speed
       FROM fact_flags WHERE is_totaalverkeer AND is_volledig_uur
       GROUP BY ALL"""
)

WEEKDAY_PROFILE_SQL = layer_sql(
    """, days AS (
         SELECT id_meetlocatie, meetdatum, cast(sum(som_uurintensiteit) AS DECIMAL(38,6)) AS day_flow
         FROM daily_totals WHERE id_meetlocatie IS NOT NULL GROUP BY ALL HAVING sum(som_uurintensiteit) IS NOT NULL
       )
       SELECT id_meetlocatie, cast(isodow(meetdatum) AS SMALLINT) AS weekdag_iso, count(*) AS days,
         avg(cast(day_flow AS DOUBLE)) AS mean_day_flow, max(day_flow) AS max_day_flow
       FROM days GROUP BY ALL"""
)

ROLLING_7DAY_FLOW_SQL = layer_sql(
    """SELECT a.id_meetlocatie, a.ndw_index, a.rijstrook_rijbaan, a.meetdatum,
         cast(sum(b.som_uurintensiteit) AS DECIMAL(38,6)) AS flow_7d, count(b.som_uurintensiteit) AS days_7d
       FROM daily_totals a JOIN daily_totals b
         ON a.id_meetlocatie IS NOT DISTINCT FROM b.id_meetlocatie AND a.ndw_index IS NOT DISTINCT FROM b.ndw_index
        AND a.rijstrook_rijbaan IS NOT DISTINCT FROM b.rijstrook_rijbaan
        AND b.meetdatum BETWEEN a.meetdatum - INTERVAL 6 DAY AND a.meetdatum
       GROUP BY a.id_meetlocatie, a.ndw_index, a.rijstrook_rijbaan, a.meetdatum"""
)

DAY_OVER_DAY_CHANGE_SQL = layer_sql(
    """, prev AS (
         SELECT id_meetlocatie, ndw_index, rijstrook_rijbaan, meetdatum, som_uurintensiteit AS flow,
           lag(meetdatum) OVER w AS prev_meetdatum, lag(som_uurintensiteit) OVER w AS prev_flow
         FROM daily_totals
         WINDOW w AS (PARTITION BY id_meetlocatie, ndw_index, rijstrook_rijbaan ORDER BY meetdatum)
       )
       SELECT *, cast(flow - prev_flow AS DECIMAL(29,6)) AS flow_change, cast(meetdatum - prev_meetdatum AS INTEGER) AS gap_days
       FROM prev"""
)

LANE_SHARE_SQL = layer_sql(
    """SELECT meetdatum, id_meetlocatie, ndw_index, rijstrook_rijbaan, som_uurintensiteit AS lane_flow,
         cast(sum(som_uurintensiteit) OVER (PARTITION BY meetdatum, id_meetlocatie, ndw_index) AS DECIMAL(38,6)) AS site_flow,
         cast(som_uurintensiteit AS DOUBLE)
           / nullif(cast(sum(som_uurintensiteit) OVER (PARTITION BY meetdatum, id_meetlocatie, ndw_index) AS DOUBLE), 0) AS share
       FROM daily_totals"""
)

CATEGORY_SHARE_SQL = layer_sql(
    """SELECT c.meetdatum, c.id_meetlocatie, c.ndw_index, c.rijstrook_rijbaan, c.voertuigcategorie,
         c.som_uurintensiteit AS category_flow, t.som_uurintensiteit AS total_flow,
         cast(c.som_uurintensiteit AS DOUBLE) / nullif(cast(t.som_uurintensiteit AS DOUBLE), 0) AS share
       FROM daily_by_category c LEFT JOIN daily_totals t
         ON c.meetdatum = t.meetdatum AND c.id_meetlocatie IS NOT DISTINCT FROM t.id_meetlocatie
        AND c.ndw_index IS NOT DISTINCT FROM t.ndw_index AND c.rijstrook_rijbaan IS NOT DISTINCT FROM t.rijstrook_rijbaan"""
)

LOWEST_SPEED_HOURS_SQL = layer_sql(
    """, hour_ranked AS (
         SELECT id_meetlocatie, ndw_index, rijstrook_rijbaan, start_meetperiode, gem_snelheid,
           cast(row_number() OVER (PARTITION BY id_meetlocatie ORDER BY gem_snelheid, start_meetperiode, ndw_index COLLATE "C",
                rijstrook_rijbaan COLLATE "C" NULLS FIRST, eind_meetperiode) AS INTEGER) AS hour_rank
         FROM fact_flags
         WHERE is_totaalverkeer AND is_volledig_uur AND snelheid_bruikbaar AND id_meetlocatie IS NOT NULL
       )
       SELECT id_meetlocatie, hour_rank, ndw_index, rijstrook_rijbaan, start_meetperiode, gem_snelheid FROM hour_ranked WHERE hour_rank <= 5"""
)


def series_gap_report(totals: DataFrame) -> DataFrame:
    """Runs of calendar days without any daily row inside each series' delivered span.

    A missing day is a day nothing was delivered for the series, which tells a
    delivery gap apart from an outage (delivered but unusable hours). Found
    with one ``lag`` over the days a series has; missing days are never
    materialised one by one.
    """
    w = Window.partitionBy(*SERIES).orderBy("meetdatum")
    days = totals.where(F.col("meetdatum").isNotNull()).select(*SERIES, "meetdatum").distinct()
    gaps = days.withColumn("_prev", F.lag("meetdatum").over(w)).where(F.datediff("meetdatum", "_prev") > 1)
    return gaps.select(
        *SERIES,
        F.date_add("_prev", 1).alias("gap_start"),
        (F.datediff("meetdatum", "_prev") - 1).cast("int").alias("gap_days"),
    )


def lane_coverage_monthly(totals: DataFrame) -> DataFrame:
    """Monthly flow and speed coverage per site and lane: usable full hours over
    delivered full hours, summed over days and indexes before dividing."""
    monthly = totals.withColumn("maand", F.trunc("meetdatum", "month")).groupBy("id_meetlocatie", "rijstrook_rijbaan", "maand")
    out = monthly.agg(
        F.sum("aantal_volledige_uurvakken").cast("bigint").alias("volledige_uren"),
        F.sum("aantal_uurvakken_intensiteit_bruikbaar").cast("bigint").alias("uren_intensiteit_bruikbaar"),
        F.sum("aantal_uurvakken_snelheid_bruikbaar").cast("bigint").alias("uren_snelheid_bruikbaar"),
    )
    return out.withColumns(
        {
            "dekking_intensiteit": ratio_double(F.col("uren_intensiteit_bruikbaar") * F.lit(100), F.col("volledige_uren")),
            "dekking_snelheid": ratio_double(F.col("uren_snelheid_bruikbaar") * F.lit(100), F.col("volledige_uren")),
        }
    )


SERIES_GAP_REPORT_SQL = layer_sql(
    """, days AS (SELECT DISTINCT id_meetlocatie, ndw_index, rijstrook_rijbaan, meetdatum FROM daily_totals WHERE meetdatum IS NOT NULL),
       prev AS (
         SELECT *, lag(meetdatum) OVER (PARTITION BY id_meetlocatie, ndw_index, rijstrook_rijbaan ORDER BY meetdatum) AS p FROM days
       )
       SELECT id_meetlocatie, ndw_index, rijstrook_rijbaan, cast(p + INTERVAL 1 DAY AS DATE) AS gap_start,
         cast(meetdatum - p - 1 AS INTEGER) AS gap_days
       FROM prev WHERE meetdatum - p > 1"""
)

LANE_COVERAGE_MONTHLY_SQL = layer_sql(
    """SELECT id_meetlocatie, rijstrook_rijbaan, date_trunc('month', meetdatum)::DATE AS maand,
         cast(sum(aantal_volledige_uurvakken) AS BIGINT) AS volledige_uren,
         cast(sum(aantal_uurvakken_intensiteit_bruikbaar) AS BIGINT) AS uren_intensiteit_bruikbaar,
         cast(sum(aantal_uurvakken_snelheid_bruikbaar) AS BIGINT) AS uren_snelheid_bruikbaar,
         100.0 * sum(aantal_uurvakken_intensiteit_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_intensiteit,
         100.0 * sum(aantal_uurvakken_snelheid_bruikbaar) / nullif(sum(aantal_volledige_uurvakken), 0) AS dekking_snelheid
       FROM daily_totals GROUP BY ALL"""
)

NEIGHBOUR_FLOW_BALANCE_SQL = layer_sql(
    """, wide AS (
  SELECT nullif(trim(r.source_payload['id_meetlocatie'], ' '), '') AS site, nullif(trim(r.source_payload['opvolger'], ' '), '') AS opvolger,
         row_number() OVER (PARTITION BY nullif(trim(r.source_payload['id_meetlocatie'], ' '), '')
                            ORDER BY b.ingestietijdstip DESC, r.source_row_number DESC, r.batch_id DESC) AS n
  FROM raw_once r JOIN ingest_batches b ON r.batch_id = b.batch_id AND b.status = 'loaded'
  WHERE list_contains(map_keys(r.source_payload), 'naam_meetlocatie')
), usable AS (SELECT * FROM measured WHERE is_totaalverkeer AND f_flow)
SELECT w.site AS id_meetlocatie, w.opvolger, cast(date_trunc('month', a.start_meetperiode) AS DATE) AS maand, count(*) AS hours,
       sum(a.gem_intensiteit) AS site_flow, sum(b.gem_intensiteit) AS next_flow,
       cast(sum(b.gem_intensiteit) AS DOUBLE) / nullif(cast(sum(a.gem_intensiteit) AS DOUBLE), 0) AS ratio
FROM wide w JOIN usable a ON a.id_meetlocatie = w.site
JOIN usable b ON b.id_meetlocatie = w.opvolger AND b.start_meetperiode = a.start_meetperiode
 AND b.ndw_index IS NOT DISTINCT FROM a.ndw_index AND b.rijstrook_rijbaan IS NOT DISTINCT FROM a.rijstrook_rijbaan
WHERE w.n = 1 AND w.opvolger <> w.site GROUP BY ALL"""
)

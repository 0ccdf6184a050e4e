"""Runnable jobs over a data folder holding ``ingest_batches``, ``raw_records``
and ``delivery_files``. Each job takes a Spark session and the folder and
returns its result as a DataFrame; tables it builds are written below the
session's checkpoint folder and reused by later jobs of the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import (
    analytics, approx, audits, dedup, graph, kpis, learning, metrics, plausibility, quality, revisions, road_events, source_checks, staging,
)
from roadlake.operators.staging import staging_view as _staging_view
from roadlake.plans import build, incremental, ingest, store
from roadlake.plans.layers import BUILD_ORDER, Layers, layers_for
from roadlake.session import prepare
from roadlake.sources import deliveries
from roadlake.sources.tables import read_deliveries, read_inputs

# Dashboard defaults: the documented use is one site and lane.
DASHBOARD_SITE = "MX00_HUB_0001ra"
DASHBOARD_LANE = "lane1"


def _published(spark: SparkSession, data_dir: str, relation: str, check: bool = False) -> DataFrame:
    layers = layers_for(spark, data_dir)
    df = layers.table(relation)
    if check:
        layers.checks(relation)
    return df


# -- staging and silver ------------------------------------------------------


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 31-column view of the raw rows of loaded batches (not written)."""
    inputs = read_inputs(prepare(spark), data_dir)
    return _staging_view(inputs.raw, inputs.ledger)


def silver_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded table of every staged row; written, then checked (results stored)."""
    return _published(spark, data_dir, "silver_measurements", check=True)


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "site_profile")


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "status_profile")


# -- gold --------------------------------------------------------------------


def hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hourly fact, written partitioned by date, then checked (unique id, no test rows)."""
    return _published(spark, data_dir, "hourly_fact", check=True)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "daily_totals")


def daily_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "daily_by_category", check=True)


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "daily_quality", check=True)


# -- metrics -----------------------------------------------------------------


def metric_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_hourly_records(_published(spark, data_dir, "hourly_fact"))


def metric_total_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_total_flow(_published(spark, data_dir, "daily_totals"))


def metric_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_weighted_speed(_published(spark, data_dir, "daily_totals"))


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_coverage(_published(spark, data_dir, "daily_totals"))


def metric_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_category(_published(spark, data_dir, "daily_by_category"))


def metric_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_quality(_published(spark, data_dir, "daily_quality"))


def metric_query(spark: SparkSession, data_dir: str, site: str = DASHBOARD_SITE, lane: str = DASHBOARD_LANE) -> DataFrame:
    return metrics.metric_query(_published(spark, data_dir, "daily_totals"), site, lane)


def flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.flow_rollup(_published(spark, data_dir, "daily_totals"))


def network_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.network_weekly_kpis(_published(spark, data_dir, "daily_totals"))


def busiest_sites_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.busiest_sites_monthly(_published(spark, data_dir, "daily_totals"))


# -- analyses ------------------------------------------------------------------


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hour_of_day_profile(_published(spark, data_dir, "hourly_fact"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_profile(_published(spark, data_dir, "daily_totals"))


def rolling_7day_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_flow(_published(spark, data_dir, "daily_totals"))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.day_over_day_change(_published(spark, data_dir, "daily_totals"))


def lowest_speed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lowest_speed_hours(_published(spark, data_dir, "hourly_fact"))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_share(
        _published(spark, data_dir, "daily_by_category"), _published(spark, data_dir, "daily_totals")
    )


def lane_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lane_share(_published(spark, data_dir, "daily_totals"))


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.outage_intervals(_published(spark, data_dir, "hourly_fact"))


def speed_flow_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_flow_correlation(_published(spark, data_dir, "hourly_fact"))


def speed_flow_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_flow_regression(_published(spark, data_dir, "hourly_fact"))


def flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flow_anomalies(_published(spark, data_dir, "hourly_fact"))


# -- approximate -----------------------------------------------------------------


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_keys(_published(spark, data_dir, "silver_measurements"))


def approx_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_hourly_records(_published(spark, data_dir, "hourly_fact"))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_flow_quantiles(_published(spark, data_dir, "hourly_fact"))


# -- audits --------------------------------------------------------------------------


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_measurements(_published(spark, data_dir, "silver_measurements"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = layers_for(spark, data_dir)
    return audits.late_rows(layers.silver(), layers.inputs.ledger)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return audits.payload_schema_drift(inputs.raw, inputs.ledger)


def orphan_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return audits.orphan_raw_rows(inputs.raw, inputs.ledger)


def cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return audits.cast_violations(inputs.raw)


def period_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _published(spark, data_dir, "silver_measurements")
    return quality.period_order_violations(silver)


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _published(spark, data_dir, "silver_measurements")
    return quality.required_field_violations(silver)


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.version_changes(_published(spark, data_dir, "silver_measurements"))


def _graded_with(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Graded rows and the fact with further payload fields as text."""
    inputs = read_inputs(prepare(spark), data_dir)
    silver = quality.silver_measurements(staging.staging_rows(inputs.raw, inputs.ledger, fields), fields)
    return silver, dedup.latest_version(dedup.fact_rows(silver, dedup.FACT_COLUMNS + fields))


def plausibility_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all plausibility tests; failing rows are written with the name of their test."""
    silver, fact = _graded_with(spark, data_dir, plausibility.PAYLOAD_FIELDS)
    failures = store.written(plausibility.failing_rows(silver, fact), "plausibility_failures")
    return plausibility.plausibility_report(silver, fact, failures)


def direction_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per site, driving direction and vehicle category; written."""
    _, fact = _graded_with(spark, data_dir, kpis.DIRECTION_FIELDS)
    return store.written(kpis.direction_daily_kpis(fact), "direction_daily_kpis")


def request_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested dates of every export request have not been delivered."""
    layers = layers_for(spark, data_dir)
    return audits.request_completeness(layers.silver(), layers.inputs.ledger)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every layer per measurement date."""
    names = ("silver_measurements", "hourly_fact", "daily_totals", "daily_by_category", "daily_quality")
    return audits.layer_reconciliation(*(_published(spark, data_dir, name) for name in names))


def neighbour_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flow of each site against the next site down the road."""
    return analytics.neighbour_flow_balance(_published(spark, data_dir, "hourly_fact"), site_registry(spark, data_dir))


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow hours joined over time and along the road into jams."""
    return road_events.traffic_jams(_published(spark, data_dir, "hourly_fact"), site_registry(spark, data_dir))


def yearly_flow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic growth per site and year over the hours measured in both years."""
    return road_events.yearly_flow_growth(_published(spark, data_dir, "hourly_fact"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence, filling, type, range and codes of every delivered field."""
    inputs = read_inputs(prepare(spark), data_dir)
    return source_checks.field_profile(inputs.raw, inputs.ledger)


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each batch around the clock changes."""
    return source_checks.clock_change_audit(_published(spark, data_dir, "silver_measurements"))


def kpi_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily figures that each later delivery changed."""
    return revisions.kpi_revisions(_published(spark, data_dir, "silver_measurements"))


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each correcting batch moved the flow and speed of the rows it replaced."""
    return revisions.value_drift(_published(spark, data_dir, "silver_measurements"))


def test_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = layers_for(spark, data_dir)
    return audits.test_export_diff(layers.silver(), layers.fact())


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.batch_overlap(_published(spark, data_dir, "silver_measurements"))


def batch_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = layers_for(spark, data_dir)
    return audits.batch_survival(layers.silver(), layers.fact(), layers.inputs.ledger)


def site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return audits.site_registry(inputs.raw, inputs.ledger)


def site_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.site_chain_components(site_registry(spark, data_dir))


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return audits.ingestion_audit(inputs.ledger, inputs.raw)


# -- learned models ------------------------------------------------------------------


def flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.flow_forecast(_published(spark, data_dir, "hourly_fact"))


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.speed_imputation(_published(spark, data_dir, "hourly_fact"))


def error_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.error_code_classifier(_published(spark, data_dir, "hourly_fact"))



# -- deliveries and the bronze load ------------------------------------------------


def _parsed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file once and keep the result as a written table."""
    files = read_deliveries(prepare(spark), data_dir)
    path = f"{store.new_run_folder(spark, 'parsed_deliveries')}/parsed"
    with deliveries.one_file_per_batch(spark):
        store.write_table(deliveries.parse_deliveries(files), path)
    return store.read_table(spark, path, deliveries.PARSED_SCHEMA)


def delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_records(_parsed_deliveries(spark, data_dir))


def delivery_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.shape_check(_parsed_deliveries(spark, data_dir))


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.fingerprints(read_deliveries(prepare(spark), data_dir))


def delivery_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    files = read_deliveries(spark, data_dir)
    return ingest.admission(files, inputs.ledger, inputs.raw).select("object_key", "action", "batch_id", "resume_after")


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return ingest.resume_points(inputs.ledger, inputs.raw)


def batch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(prepare(spark), data_dir)
    return ingest.batch_state_report(inputs.ledger)


def raw_layer(spark: SparkSession, data_dir: str, purpose: str) -> tuple[ingest.RawLayer, str]:
    """A raw layer over the given ledger and raw rows with a fresh folder for what a run appends."""
    inputs = read_inputs(prepare(spark), data_dir)
    folder = store.new_run_folder(spark, purpose)
    return ingest.RawLayer(spark, inputs.ledger, inputs.raw, f"{folder}/bronze"), folder


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into the ledger and raw rows (appended to a fresh folder)."""
    layer, folder = raw_layer(spark, data_dir, "bronze_ingest")
    files = read_deliveries(spark, data_dir)
    return ingest.bronze_ingest(spark, files, layer, f"{folder}/run1")


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load twice over the same files; the second run must add nothing twice."""
    layer, folder = raw_layer(spark, data_dir, "bronze_ingest_restart")
    files = read_deliveries(spark, data_dir)
    ingest.bronze_ingest(spark, files, layer, f"{folder}/run1")
    return ingest.bronze_ingest(spark, files, layer, f"{folder}/run2")


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new and interrupted deliveries record by record, with bad records in quarantine."""
    layer, folder = raw_layer(spark, data_dir, "quarantine_load")
    return ingest.quarantine_ingest(spark, read_deliveries(spark, data_dir), layer, f"{folder}/run1")


# -- incremental builds ----------------------------------------------------------------


def _lake(spark: SparkSession, purpose: str) -> incremental.IncrementalLake:
    return incremental.IncrementalLake(spark, f"{store.new_run_folder(spark, purpose)}/lake")


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built up to the lower-median registration time, then brought up to date incrementally."""
    inputs = read_inputs(prepare(spark), data_dir)
    lake = _lake(spark, "silver_incremental")
    cutoff = incremental.lower_median_registration(inputs.ledger)
    lake.silver_incremental(inputs.raw, incremental.ledger_as_of(inputs.ledger, cutoff))
    lake.silver_incremental(inputs.raw, inputs.ledger)
    lake.silver_incremental(inputs.raw, inputs.ledger)
    return lake.silver()


def _gold_incremental_lake(spark: SparkSession, data_dir: str) -> incremental.IncrementalLake:
    inputs = read_inputs(prepare(spark), data_dir)
    lake = _lake(spark, "gold_incremental")
    cutoff = incremental.lower_median_registration(inputs.ledger)
    lake.build_from(inputs.raw, incremental.ledger_as_of(inputs.ledger, cutoff))
    lake.build_from(inputs.raw, inputs.ledger)
    lake.build_from(inputs.raw, inputs.ledger)
    return lake


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and daily tables built up to a cutoff, then refreshed with the later batches; returns the fact."""
    return _gold_incremental_lake(spark, data_dir).fact()


def column_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change the columns of the graded table and the fact between two incremental runs; returns the fact.

    The first run covers the batches registered up to the lower median. Its
    tables have the driving direction but not the deviation marker. The later
    runs keep the usual columns, so the marker is NULL in rows of the first.
    """
    inputs = read_inputs(prepare(spark), data_dir)
    root = f"{store.new_run_folder(spark, 'column_rollout')}/lake"
    before = incremental.IncrementalLake(spark, root, ["rijrichting"], ["traffic_flow_deviation_exclusions"])
    before.build_from(inputs.raw, incremental.ledger_as_of(inputs.ledger, incremental.lower_median_registration(inputs.ledger)))
    after = incremental.IncrementalLake(spark, root)
    after.build_from(inputs.raw, inputs.ledger)
    after.build_from(inputs.raw, inputs.ledger)
    return after.fact()


def date_range_backfill(spark: SparkSession, data_dir: str, first: str = "2025-01-01", last: str = "2025-03-31") -> DataFrame:
    """Delete the fact and daily rows of one date range, then rebuild them from all versions in
    silver; returns daily totals. Rows of other dates are not written."""
    inputs = read_inputs(prepare(spark), data_dir)
    lake = _lake(spark, "date_range_backfill")
    lake.build_from(inputs.raw, inputs.ledger)
    dates = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("meetdatum"))
    lake.delete_dates(dates)
    lake.recompute_dates(dates)
    cols = ["meetdatum", "id_meetlocatie", "ndw_index", "rijstrook_rijbaan", "aantal_geleverde_tijdvakken",
            "som_uurintensiteit", "snelheid_gewogen_teller", "snelheid_gewicht", "dekking_intensiteit_pct"]
    return lake.daily_totals().select(*cols)


def batch_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the last loaded (non-test) batch from built layers; returns the updated fact."""
    inputs = read_inputs(prepare(spark), data_dir)
    lake = _lake(spark, "batch_retraction")
    lake.build_from(inputs.raw, inputs.ledger)
    batch = incremental.latest_non_test_batch(inputs.ledger)
    if batch is None:
        return lake.fact()
    ledger = incremental.withdraw(inputs.ledger, batch)
    lake.gold_incremental(ledger)
    lake.remove_from_silver(inputs.ledger.where(F.col("batch_id") == batch))
    return lake.fact()


def fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact as it stood at the lower-median registration time of the loaded batches."""
    inputs = read_inputs(prepare(spark), data_dir)
    cutoff = incremental.lower_median_registration(inputs.ledger)
    silver = layers_for(spark, data_dir).silver()
    if cutoff is not None:
        silver = silver.where(F.unix_micros("batch_ingestietijdstip") <= cutoff)
    return dedup.hourly_fact(silver)


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay loaded batches one at a time through the incremental builds, and compare
    the fact of each step with a full rebuild; returns the final fact."""
    inputs = read_inputs(prepare(spark), data_dir)
    lake = _lake(spark, "batch_replay")
    order = (
        inputs.ledger.where(F.col("status") == "loaded")
        .orderBy("ingestietijdstip", "batch_id")
        .select("batch_id")
        .collect()
    )
    batches = [row["batch_id"] for row in order]
    steps = store.written(spark.createDataFrame(list(enumerate(batches)), "step long, batch_id string"), "batch_replay")
    ledger = store.written(inputs.ledger.join(F.broadcast(steps), "batch_id", "left"), "batch_replay")
    snapshots = []
    for step in range(len(batches)):
        later = F.col("step") > F.lit(step)
        status = F.when(later, F.lit("loading")).otherwise(F.col("status"))
        lake.build_from(inputs.raw, ledger.withColumn("status", status).drop("step"))
        snapshots.append(lake.gold_tables.latest())
    replayed = lake.gold_tables.fingerprints("hourly_fact", lake.gold_schemas["hourly_fact"])
    rebuilt = incremental.rebuilt_fingerprints(layers_for(spark, data_dir).silver(), steps, lake.fact_columns)
    expected = (0, 0)
    for step, batch in enumerate(batches):
        expected = rebuilt.get(step, expected)
        if replayed.get(snapshots[step], (0, 0)) != expected:
            raise AssertionError(f"incremental fact differs from a full rebuild after batch {batch}")
    return lake.fact()


# -- full build, checks and the scheduled refresh ------------------------------------------


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all layers in order into a fresh folder; returns the build report."""
    inputs = read_inputs(prepare(spark), data_dir)
    folder = store.new_run_folder(spark, "full_build")
    layers = Layers(spark, inputs, f"{folder}/layers", reuse=False)
    return build.full_build(spark, layers, f"{folder}/build_report")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 42 data tests over the raw tables and the built layers; results are stored."""
    layers = layers_for(spark, data_dir)
    relations = ["ingest_batches", "raw_records"] + list(BUILD_ORDER)
    results = build.check_suite(
        {r: (layers.inputs.ledger if r == "ingest_batches" else layers.inputs.raw if r == "raw_records" else layers.table(r)) for r in relations},
        layers.inputs.ledger,
    )
    path = f"{store.new_run_folder(spark, 'check_suite')}/results"
    store.write_table(results.coalesce(1), path)
    return spark.read.parquet(path)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """From new deliveries to refreshed daily totals: the layers are first built
    from the current ledger and raw rows, then one scheduled refresh runs."""
    layer, folder = raw_layer(spark, data_dir, "end_to_end_refresh")
    lake = incremental.IncrementalLake(spark, f"{folder}/lake")
    lake.build_from(layer.raw(), layer.ledger())
    files = read_deliveries(spark, data_dir)
    return build.refresh(spark, files, layer, lake, f"{folder}/refresh")


# -- further analyses ------------------------------------------------------------------------


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without any delivered row inside each series' span."""
    return analytics.series_gap_report(_published(spark, data_dir, "daily_totals"))


def lane_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flow and speed coverage per site and lane."""
    return analytics.lane_coverage_monthly(_published(spark, data_dir, "daily_totals"))

"""Full build with gating checks, the check suite, and the scheduled refresh.

A full build creates the relations in dependency order. After each relation
is written its own tests run on the written table and their results are
stored. A relation whose tests, or any upstream relation's tests, fail is
still reported, but everything downstream of it is skipped: not built, not
published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.operators import audits, quality, staging
from roadlake.operators import checks as chk
from roadlake.plans import ingest, store
from roadlake.plans.incremental import IncrementalLake
from roadlake.plans.layers import BUILD_ORDER, LAYER, UPSTREAM, Layers
from roadlake.session import prepare

SOURCES = ("ingest_batches", "raw_records")

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("built", T.BooleanType()),
        T.StructField("checks_failed", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _failed_tests(results: DataFrame) -> int:
    return int(results.where(F.col("failures") > 0).count())


def full_build(spark: SparkSession, layers: Layers, report_path: str) -> DataFrame:
    """Build and test every relation, skipping those downstream of a failure.

    ``layers`` should point at a fresh root so nothing is reused. The report
    (one row per relation) is written to ``report_path`` and returned.
    """
    prepare(spark)
    failed: set[str] = set()
    for source in SOURCES:
        if _failed_tests(layers.checks(source)) > 0:
            failed.add(source)
    rows = []
    for relation in BUILD_ORDER:
        blocked = any(up in failed for up in _ancestors(relation))
        if blocked:
            failed.add(relation)
            rows.append((relation, LAYER[relation], False, None, None))
            continue
        table = layers.table(relation)
        n_failed = _failed_tests(layers.checks(relation))
        if n_failed:
            failed.add(relation)
        rows.append((relation, LAYER[relation], True, n_failed, table.count()))
    report = spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)
    store.write_table(report.coalesce(1), report_path)
    return store.read_table(spark, report_path, BUILD_REPORT_SCHEMA)


def _ancestors(relation: str) -> set[str]:
    out: set[str] = set()
    todo = list(UPSTREAM.get(relation, ()))
    while todo:
        r = todo.pop()
        if r not in out:
            out.add(r)
            todo.extend(UPSTREAM.get(r, ()))
    return out


def check_suite(tables: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """All tests of all relations given in ``tables`` (relation name -> table)."""
    parts = [chk.run_checks(name, df, parents={"ingest_batches": ledger}) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_check_suite(lake: IncrementalLake, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """The check suite over the raw tables and the tables of an incremental lake."""
    silver = lake.silver()
    tables = {
        "ingest_batches": ledger,
        "raw_records": raw,
        "silver_measurements": silver,
        "site_profile": quality.site_profile(silver),
        "status_profile": quality.status_profile(silver),
        "hourly_fact": lake.fact(),
        "daily_totals": lake.daily_totals(),
        "daily_by_category": lake.daily_by_category(),
        "daily_quality": lake.daily_quality(),
    }
    return check_suite(tables, ledger)


def load_exports(
    spark: SparkSession, files: DataFrame, manifest: DataFrame, layer: ingest.RawLayer, run_folder: str
) -> DataFrame:
    """Load exports by a manifest and report per file its request, its batch, and rows outside the requested period.

    ``field_chars`` counts the characters of all fields in the file's raw rows. The
    two counts of rows outside the period are NULL if the period lacks an end.
    """
    ingest.load_files(spark, files, layer, run_folder, manifest=manifest)
    ledger, raw = layer.ledger(), layer.raw()
    late = audits.late_rows(quality.silver_measurements(staging.staging_rows(raw, ledger)), ledger)
    chars = F.length(F.array_join(F.map_values("source_payload"), "")).cast("bigint")
    texts = raw.groupBy("batch_id").agg(F.sum(chars).alias("field_chars"))
    return ledger.join(texts, "batch_id", "left").join(late, "batch_id", "left").select(
        F.col("bron_object_key").alias("object_key"), *ingest.MANIFEST_SCHEMA.fieldNames()[2:], "status",
        "aantal_records_geladen", "field_chars", "before_period", "after_period")


def refresh(
    spark: SparkSession,
    files: DataFrame,
    layer: ingest.RawLayer,
    lake: IncrementalLake,
    run_folder: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """The scheduled job: load new deliveries, update silver and gold
    incrementally, run and store the check suite; returns the daily totals."""
    ingest.bronze_ingest(spark, files, layer, f"{run_folder}/ingest", run_time)
    ledger, raw = layer.ledger(), layer.raw()
    lake.silver_incremental(raw, ledger)
    lake.gold_incremental(ledger)
    results = lake_check_suite(lake, ledger, raw)
    store.write_table(results.coalesce(1), f"{run_folder}/check_results")
    return lake.daily_totals()

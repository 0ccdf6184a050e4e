"""The gated build, the check suite and the batch replay, on clean and on faulty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlake.contract import TEST_EXPORT_NAME
from roadlake.operators import checks
from roadlake.plans import jobs
from roadlake.plans.layers import BUILD_ORDER, Layers
from roadlake.sources.tables import read_inputs, table_path


def _write_inputs(spark, folder, ledger, raw) -> str:
    ledger.write.parquet(table_path(str(folder), "ingest_batches"))
    raw.write.parquet(table_path(str(folder), "raw_records"))
    return str(folder)


@pytest.fixture
def clean(spark, sf0001):
    """Loaded batches whose rows all have a site, an index and a period in order."""
    inputs = read_inputs(spark, sf0001)
    field = {f: F.trim(F.try_element_at("source_payload", F.lit(f)))
             for f in ("id_meetlocatie", "ndw_index", "start_meetperiode", "eind_meetperiode")}
    whole = (field["id_meetlocatie"] != "") & (field["ndw_index"] != "") & (field["start_meetperiode"] < field["eind_meetperiode"])
    ledger = inputs.ledger.where("status = 'loaded'")
    return ledger, inputs.raw.where(whole).join(ledger.select("batch_id"), "batch_id", "left_semi")


def _with_field(raw, condition, field, value):
    payload = F.transform_values("source_payload", lambda k, v: F.when(k == field, F.lit(value)).otherwise(v))
    return raw.withColumn("source_payload", F.when(condition, payload).otherwise(F.col("source_payload")))


def test_clean_input_is_built_and_passes_every_check(spark, clean, tmp_path):
    folder = _write_inputs(spark, tmp_path / "clean", *clean)
    report = {r["relation"]: r for r in jobs.full_build(spark, folder).collect()}
    assert set(report) == set(BUILD_ORDER)
    assert all(r["built"] and r["checks_failed"] == 0 for r in report.values())
    assert report["silver_measurements"]["row_count"] == clean[1].select("batch_id", "source_row_number").distinct().count()
    suite = jobs.check_suite(spark, folder).collect()
    assert len(suite) == sum(c.count() for c in checks.SUITE.values()) == 42
    assert {r["failures"] for r in suite} == {0}


def test_a_fault_in_the_graded_table_stops_all_that_is_built_from_it(spark, clean, tmp_path):
    ledger, raw = clean
    # The test export never reaches the fact.
    shown = raw.join(ledger.where(F.col("bron_bestandsnaam") != TEST_EXPORT_NAME), "batch_id", "left_semi")
    first = shown.agg(F.min(F.struct("batch_id", "source_row_number")).alias("r")).first()["r"]
    one = (F.col("batch_id") == first[0]) & (F.col("source_row_number") == first[1])
    folder = _write_inputs(spark, tmp_path / "no-site", ledger, _with_field(raw, one, "id_meetlocatie", " "))
    report = {r["relation"]: (r["built"], r["checks_failed"]) for r in jobs.full_build(spark, folder).collect()}
    assert report.pop("silver_measurements") == (True, 1)
    assert set(report.values()) == {(False, None)}
    failed = {(r["relation"], r["column_name"]): r["failures"] for r in jobs.check_suite(spark, folder).collect() if r["failures"]}
    assert failed["silver_measurements", "id_meetlocatie"] == failed["hourly_fact", "id_meetlocatie"] == 1


def test_a_fault_in_the_ledger_stops_everything(spark, clean, tmp_path):
    ledger, raw = clean
    folder = _write_inputs(spark, tmp_path / "copies", ledger.withColumn("bron_object_key", F.lit("same.csv")), raw)
    assert {(r["built"], r["row_count"]) for r in jobs.full_build(spark, folder).collect()} == {(False, None)}


def test_replay_ends_with_the_fact_of_a_full_build(spark, clean, tmp_path):
    ledger, raw = clean
    last = ledger.orderBy(F.desc("ingestietijdstip"), "batch_id").limit(3)
    folder = _write_inputs(spark, tmp_path / "three", last, raw.join(last.select("batch_id"), "batch_id", "left_semi"))
    replayed = jobs.batch_replay(spark, folder)
    full = jobs.hourly_fact(spark, folder).select(*replayed.columns)
    assert replayed.count() > 0
    assert replayed.exceptAll(full).isEmpty() and full.exceptAll(replayed).isEmpty()


def test_replay_notices_a_wrong_step(spark, sf0001, monkeypatch):
    whole = Layers.silver
    monkeypatch.setattr(Layers, "silver", lambda self: whole(self).withColumn("gem_snelheid", F.lit(1).cast("decimal(18,6)")))
    with pytest.raises(AssertionError, match="differs from a full rebuild"):
        jobs.batch_replay(spark, sf0001)

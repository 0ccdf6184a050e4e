"""Small building blocks: upserts, schema synchronisation, file reading and publishing.

Rows and files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from roadlake.contract import LEDGER_SCHEMA, RAW_SCHEMA
from roadlake.operators import checks, dedup
from roadlake.plans.layers import Layers
from roadlake.sources.tables import Inputs, read_inputs


def test_keyed_upsert_replaces_null_safe_keys_and_syncs_schema(spark):
    target = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("c", 3, "z")], "k string, v int, old string")
    delta = spark.createDataFrame([(None, 20, 1.5), ("d", 40, 2.5)], "k string, v int, new double")
    out = {tuple(r) for r in dedup.keyed_upsert(target, delta, ["k"]).collect()}
    assert out == {("a", 1, None), ("c", 3, None), (None, 20, 1.5), ("d", 40, 2.5)}
    assert dedup.schema_sync(target, delta).columns == ["k", "v", "new"]


def test_unprocessed_batches(spark):
    source = spark.createDataFrame([("b1", 1), ("b2", 2), ("b3", 3)], "batch_id string, x int")
    done = spark.createDataFrame([("b2",), ("b9",)], "batch_id string")
    assert sorted(r["batch_id"] for r in dedup.unprocessed_batches(source, done).collect()) == ["b1", "b3"]


def test_checks_fail_on_seeded_faults(spark):
    df = spark.createDataFrame(
        [("b1", "k1", "loaded"), ("b1", "k2", "done"), (None, "k2", None)], "batch_id string, bron_object_key string, status string"
    )
    res = {(r["test"], r["column_name"]): r["failures"] for r in checks.run_checks("ingest_batches", df).collect()}
    assert res[("not_null", "batch_id")] == 1
    assert res[("not_null", "status")] == 1
    assert res[("unique", "batch_id")] == 1
    assert res[("unique", "bron_object_key")] == 1
    assert res[("accepted_values", "status")] == 1


def test_publish_exposes_views(spark, sf0001):
    layers = Layers(spark, read_inputs(spark, sf0001), f"{spark.sparkContext.getCheckpointDir()}/pub-{uuid.uuid4().hex}")
    layers.publish(("silver_measurements", "hourly_fact", "daily_quality"))
    n = spark.sql("SELECT count(*) FROM hourly_fact WHERE is_totaalverkeer").first()[0]
    assert n == spark.sql("SELECT sum(aantal_geleverde_tijdvakken) FROM daily_quality").first()[0]


def test_cast_violations_on_made_up_values(spark):
    """Values made up for the test: each bad one is reported once, good ones never."""
    import datetime as dt

    from roadlake.contract import RAW_SCHEMA
    from roadlake.operators import audits

    good = {
        "start_meetperiode": "2024-09-18T22:00:00",
        "eind_meetperiode": " 2024-09-18 23:00:00.5 ",
        "gem_intensiteit": "-1",
        "gem_snelheid": "101.123456",
        "gewogen_gem_snelheid": "",
        "waarnemingen_intensiteit": "+60",
        "data_error_intensiteit": " 2 ",
    }
    bad = {
        "start_meetperiode": "2024-13-01 00:00:00",
        "eind_meetperiode": "2024-09-18",
        "gem_intensiteit": "1,5",
        "gem_snelheid": "1e5",
        "gewogen_gem_snelheid": "NaN",
        "waarnemingen_intensiteit": "1.1234567",
        "waarnemingen_snelheid": "1234567890123",
        "data_error_intensiteit": "1.0",
        "data_error_snelheid": "40000",
    }
    rows = [("b", 2, good, dt.datetime(2025, 1, 1)), ("b", 3, bad, dt.datetime(2025, 1, 1))]
    out = audits.cast_violations(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    got = {(r["source_row_number"], r["field"]): r["value"] for r in out}
    assert got == {(3, k): v for k, v in bad.items()}


def test_rule_checks_fail_on_seeded_faults(spark):
    """Rows made up for the test, each breaking one rule check."""
    import datetime as dt

    t = dt.datetime(2025, 1, 1, 5)
    silver = spark.createDataFrame(
        [("r1", "b", 2, "S1", t, t, "bruikbaar"), ("r2", "b", 3, "S1", t, t + dt.timedelta(hours=1), "onbekend")],
        "bronze_record_id string, batch_id string, source_row_number bigint, id_meetlocatie string, "
        "start_meetperiode timestamp_ntz, eind_meetperiode timestamp_ntz, kwaliteitsstatus string",
    )
    res = {(r["test"], r["column_name"]): r["failures"] for r in checks.run_checks("silver_measurements", silver).collect()}
    assert res[("period_order", "")] == 1 and res[("accepted_values", "kwaliteitsstatus")] == 1

    fact = spark.createDataFrame(
        [("g1", "S1", "1", t, t, True, "bruikbaar", "short", "x.csv"),
         ("g2", "S1", "1", t, t, False, "bruikbaar", "anyVehicle", "ndw_intensiteit_snelheid_test.csv")],
        "gold_record_id string, id_meetlocatie string, ndw_index string, start_meetperiode timestamp_ntz, "
        "eind_meetperiode timestamp_ntz, is_totaalverkeer boolean, kwaliteitsstatus string, voertuigcategorie string, "
        "bron_bestandsnaam string",
    )
    res = {(r["test"], r["column_name"]): r["failures"] for r in checks.run_checks("hourly_fact", fact).collect()}
    assert res[("total_flag", "")] == 2 and res[("no_test_file", "")] == 1

    cats = spark.createDataFrame([(dt.date(2025, 1, 1), "S1", "anyVehicle")], "meetdatum date, id_meetlocatie string, voertuigcategorie string")
    res = {(r["test"], r["column_name"]): r["failures"] for r in checks.run_checks("daily_by_category", cats).collect()}
    assert res[("no_total", "")] == 1

    ledger = spark.createDataFrame([("b1", "k", "loaded")], "batch_id string, bron_object_key string, status string")
    raw = spark.createDataFrame([("b1", 2, {"a": "1"}), ("zz", 2, {"a": "1"})], "batch_id string, source_row_number bigint, source_payload map<string,string>")
    res = {(r["test"], r["column_name"]): r["failures"] for r in checks.run_checks("raw_records", raw, parents={"ingest_batches": ledger}).collect()}
    assert res[("relationship", "batch_id")] == 1


def _made_up_layers(spark, rows: int) -> Layers:
    """Layers of two deliveries that both hold the same measurements: three sites, two dates and no date."""
    moment = dt.datetime(2025, 1, 1)
    ledger = [{"batch_id": b, "bron_bestandsnaam": f"{b}.csv", "status": "loaded", "ingestietijdstip": moment + dt.timedelta(days=n)}
              for n, b in enumerate("ab")]
    starts = ["2025-01-01 08:00:00", "2025-01-02 08:00:00", ""]
    raw = [(b, n, {"id_meetlocatie": f"site{n % 3}", "start_meetperiode": starts[n // 3 % 3], "voertuigcategorie": str(n // 9)}, moment)
           for b in "ab" for n in range(rows)]
    batches = spark.createDataFrame([tuple(row.get(name) for name in LEDGER_SCHEMA.names) for row in ledger], LEDGER_SCHEMA)
    root = f"{spark.sparkContext.getCheckpointDir()}/made-up-{uuid.uuid4().hex}"
    return Layers(spark, Inputs(batches, spark.createDataFrame(raw, RAW_SCHEMA)), root)


def test_fact_by_date_splits_a_crowded_date_and_keeps_every_key(spark, monkeypatch):
    silver = _made_up_layers(spark, 90).silver()
    monkeypatch.setattr(dedup, "ROWS_PER_DATE_PART", 5)
    by_date, plain = dedup.hourly_fact_by_date(silver), dedup.hourly_fact(silver)
    assert by_date.schema == plain.schema
    assert by_date.where("batch_id = 'b'").count() == by_date.count() == 90
    assert by_date.exceptAll(plain).isEmpty()


def test_layers_shuffle_no_derived_columns(spark):
    layers = _made_up_layers(spark, 9)
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    for relation, derived in (("silver_measurements", "bronze_record_id"), ("hourly_fact", "gold_record_id")):
        plan = layers.plan(relation)._jdf.queryExecution().optimizedPlan().toString()
        above, below = plan.split("RepartitionByExpression", 1)
        assert f"AS {derived}" in above and f"AS {derived}" not in below
        assert "RebalancePartitions" not in plan
    spark.conf.unset("spark.sql.debug.maxToStringFields")

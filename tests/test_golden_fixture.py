"""Golden values on a 16-row fixture that exercises every grading, versioning
and daily-KPI rule. The rows are made up for the test; the expected values
were worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadlake.contract import LEDGER_SCHEMA, RAW_SCHEMA, STANDARD_FIELDS
from roadlake.plans.layers import Layers
from roadlake.sources.tables import Inputs

HEADER = list(STANDARD_FIELDS)

B1 = [
    "S1,1,2024-12-30 00:00:00,2024-12-30 01:00:00,lane1,anyVehicle,100,80,82,10,10,60,60,0,0,,",
    "S1,1,2024-12-30 01:00:00,2024-12-30 02:00:00,lane1,anyVehicle,200,90,,30,30,60,60,,,,",
    "S1,1,2024-12-30 02:00:00,2024-12-30 03:00:00,lane1,anyVehicle,-1,-1,-1,0,0,0,0,0,0,,",
    "S1,1,2024-12-30 03:00:00,2024-12-30 04:00:00,lane1,anyVehicle,50,-1,70,5,5,60,60,0,0,,",
    "S1,1,2024-12-30 04:00:00,2024-12-30 05:00:00,lane1,anyVehicle,60,100,100,6,6,60,60,1,0,,",
    'S1,1,2024-12-30 05:00:00,2024-12-30 06:00:00,lane1,anyVehicle,70,60,60,7,7,60,60,0,1,"i,v",',
    "S1,1,2024-12-30 06:00:00,2024-12-30 07:00:00,lane1,anyVehicle,80,50,50,8,8,60,60,0,0,cat,",
    'S1,1,2024-12-30 07:00:00,2024-12-30 08:00:00,lane1,anyVehicle,90,40,40,9,0,60,60,0,0,"i, v",',
    "S1,1,2024-12-30 08:00:00,2024-12-30 09:00:00,lane1,anyVehicle,40,30,30,4,4,60,60,2,0,,x",
    "S1,1,2024-12-30 09:00:00,2024-12-30 09:30:00,lane1,anyVehicle,500,120,120,50,50,30,30,0,0,,",
    "S1,2,2024-12-30 00:00:00,2024-12-30 01:00:00,lane1,short,30,70,70,3,3,60,60,0,0,,",
    "S1,2,2024-12-30 00:00:00,2024-12-30 01:00:00,lane1,short,35,72,72,4,4,60,60,0,0,,",
    " S2 ,1,2024-12-30 00:00:00,2024-12-30 01:00:00,,,0,20,,1,1,60,60,0,0,,",
]
ONE_RECORD = {
    "b2": "S1,1,2024-12-30 00:00:00,2024-12-30 01:00:00,lane1,anyVehicle,110,84,86,20,20,60,60,0,0,,",
    "b3": "S1,1,2024-12-30 01:00:00,2024-12-30 02:00:00,lane1,anyVehicle,999,99,99,9,9,60,60,0,0,,",
    "b4": "S1,1,2024-12-30 01:00:00,2024-12-30 02:00:00,lane1,anyVehicle,777,77,77,7,7,60,60,0,0,,",
}
BATCHES = [
    ("b1", "export_1.csv", dt.datetime(2025, 1, 1), "loaded"),
    ("b2", "export_2.csv", dt.datetime(2025, 1, 2), "loaded"),
    ("b3", "export_3.csv", dt.datetime(2025, 1, 3), "failed"),
    ("b4", "ndw_intensiteit_snelheid_test.csv", dt.datetime(2025, 1, 4), "loaded"),
]


def _payload(line: str) -> dict:
    import csv
    import io

    fields = next(csv.reader(io.StringIO(line)))
    return dict(zip(HEADER, fields))


@pytest.fixture(scope="module")
def layers(spark):
    ledger_rows = [
        (b, None, "intensiteit-snelheid-export", f"bronze/{name}", name, "0" * 64, None, None, "uur", "ongewogen", False,
         t, 1, 1, status, None, t, t)
        for b, name, t, status in BATCHES
    ]
    raw_rows = [("b1", i + 2, _payload(line), dt.datetime(2025, 1, 1)) for i, line in enumerate(B1)]
    raw_rows += [(b, 2, _payload(line), dt.datetime(2025, 1, 2)) for b, line in ONE_RECORD.items()]
    ledger = spark.createDataFrame(ledger_rows, LEDGER_SCHEMA)
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMA)
    root = f"{spark.sparkContext.getCheckpointDir()}/golden-{uuid.uuid4().hex}"
    return Layers(spark, Inputs(ledger, raw), root)


def test_row_counts(layers):
    assert layers.inputs.raw.count() == 16
    assert layers.silver().count() == 15
    assert layers.fact().count() == 12


def test_grading(layers):
    rows = {(r["batch_id"], r["source_row_number"]): r for r in layers.silver().collect()}
    expected = {
        ("b1", 2): ("bruikbaar", True, True),
        ("b1", 3): ("bruikbaar", True, True),
        ("b1", 4): ("geen_meting", False, False),
        ("b1", 5): ("gedeeltelijke_meting", True, False),
        ("b1", 6): ("datafout", False, True),
        ("b1", 7): ("technisch_uitgesloten", False, False),
        ("b1", 8): ("technisch_uitgesloten", True, True),
        ("b1", 9): ("technisch_uitgesloten", False, True),
        ("b1", 10): ("bruikbaar", False, True),
        ("b1", 11): ("bruikbaar", True, True),
        ("b1", 12): ("bruikbaar", True, True),
        ("b1", 13): ("bruikbaar", True, True),
        ("b1", 14): ("bruikbaar", True, True),
        ("b2", 2): ("bruikbaar", True, True),
        ("b4", 2): ("bruikbaar", True, True),
    }
    got = {k: (r["kwaliteitsstatus"], r["intensiteit_bruikbaar"], r["snelheid_bruikbaar"]) for k, r in rows.items()}
    assert got == expected
    assert rows[("b1", 14)]["id_meetlocatie"] == "S2"
    assert rows[("b1", 4)]["gem_intensiteit"] is None and rows[("b1", 4)]["gem_intensiteit_raw"] == Decimal("-1")


def md5(batch: str, row: int) -> str:
    return hashlib.md5(f"{batch}:{row}".encode()).hexdigest()


def test_versions_in_fact(layers):
    ids = {r["bronze_record_id"] for r in layers.fact().collect()}
    assert md5("b1", 2) not in ids and md5("b1", 12) not in ids and md5("b4", 2) not in ids
    assert md5("b2", 2) in ids and md5("b1", 13) in ids and md5("b1", 3) in ids


def test_daily_totals_golden(layers):
    rows = layers.table("daily_totals").collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["meetdatum"], r["meetjaar"], r["meetmaand"], r["iso_week"], r["weekdag_iso"]) == (dt.date(2024, 12, 30), 2024, 12, 1, 1)
    assert (r["id_meetlocatie"], r["ndw_index"], r["rijstrook_rijbaan"]) == ("S1", "1", "lane1")
    assert r["aantal_geleverde_tijdvakken"] == 10
    assert r["aantal_volledige_uurvakken"] == 9
    assert r["aantal_uurvakken_intensiteit_bruikbaar"] == 4
    assert r["aantal_uurvakken_snelheid_bruikbaar"] == 6
    assert r["som_uurintensiteit"] == Decimal("440")
    assert r["gemiddelde_uurintensiteit"] == Decimal("110")
    assert r["gemiddelde_snelheid_ongewogen"] == Decimal("65.666667")
    assert r["snelheid_gewogen_teller"] == Decimal("5540")
    assert r["snelheid_gewicht"] == Decimal("68")
    assert r["gemiddelde_snelheid_gewogen"] == Decimal("81.470588")
    assert r["dekking_intensiteit_pct"] == Decimal("44.44")
    assert r["dekking_snelheid_pct"] == Decimal("66.67")
    assert r["aantal_datafouten"] == 1
    assert r["aantal_technische_uitsluitingen"] == 3


def test_daily_by_category_golden(layers):
    rows = layers.table("daily_by_category").collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["id_meetlocatie"], r["ndw_index"], r["voertuigcategorie"]) == ("S1", "2", "short")
    assert r["aantal_geleverde_tijdvakken"] == 1
    assert r["aantal_uurvakken_intensiteit_bruikbaar"] == 1
    assert r["som_uurintensiteit"] == Decimal("35")
    assert r["gemiddelde_snelheid_ongewogen"] == Decimal("72")
    assert r["snelheid_gewogen_teller"] == Decimal("288")
    assert r["snelheid_gewicht"] == Decimal("4")
    assert r["dekking_intensiteit_pct"] == Decimal("100.00")
    assert r["dekking_snelheid_pct"] == Decimal("100.00")


def test_daily_quality_golden(layers):
    rows = layers.table("daily_quality").collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["aantal_geleverde_tijdvakken"] == 10
    assert r["aantal_volledige_uurvakken"] == 9
    assert r["aantal_intensiteit_bruikbaar"] == 5
    assert r["aantal_snelheid_bruikbaar"] == 7
    assert r["aantal_zonder_meting"] == 1
    assert r["aantal_gedeeltelijke_metingen"] == 1
    assert r["aantal_datafouten"] == 1
    assert r["aantal_technische_uitsluitingen"] == 3
    assert r["dekking_intensiteit_pct"] == Decimal("50.00")
    assert r["dekking_snelheid_pct"] == Decimal("70.00")


def test_site_and_status_profiles(layers):
    sites = {(r["id_meetlocatie"], r["ndw_index"]): r for r in layers.table("site_profile").collect()}
    s11 = sites[("S1", "1")]
    assert (s11["aantal_records"], s11["aantal_bruikbare_records"], s11["aantal_rijstrookwaarden"], s11["aantal_voertuigcategorieen"]) == (12, 6, 1, 1)
    assert s11["laatste_meetperiode"] == dt.datetime(2024, 12, 30, 9, 30)
    s21 = sites[("S2", "1")]
    assert (s21["aantal_records"], s21["aantal_rijstrookwaarden"], s21["aantal_voertuigcategorieen"]) == (1, 0, 0)
    status = {r["kwaliteitsstatus"]: r for r in layers.table("status_profile").collect()}
    assert status["bruikbaar"]["aantal_records"] == 9
    assert status["bruikbaar"]["aantal_intensiteit_bruikbaar"] == 8
    assert status["bruikbaar"]["aantal_zonder_voertuigcategorie"] == 1
    assert status["bruikbaar"]["aantal_met_verkeersafwijking"] == 1
    assert status["technisch_uitgesloten"]["aantal_records"] == 3
    assert status["technisch_uitgesloten"]["aantal_intensiteit_bruikbaar"] == 1
    assert status["technisch_uitgesloten"]["aantal_snelheid_bruikbaar"] == 2


def test_metric_roll_up_equals_fact(layers):
    """Flow summed from the daily totals equals the sum over the fact's full, usable total-traffic hours."""
    from roadlake.operators import metrics

    fact = layers.fact()
    direct = fact.where(F.col("is_totaalverkeer") & F.col("is_volledig_uur") & F.col("intensiteit_bruikbaar")).agg(
        F.sum("gem_intensiteit")
    ).first()[0]
    rolled = metrics.metric_total_flow(layers.table("daily_totals")).agg(F.sum("totale_uurintensiteit")).first()[0]
    assert direct == rolled == Decimal("440")

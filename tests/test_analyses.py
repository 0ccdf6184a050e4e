"""Analyses without reference SQL, checked against brute-force versions on rows
the tests build (made up for the test), including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.operators import analytics, approx, graph, learning, road_events
from roadlake.operators.dedup import FACT_COLUMNS

FACT_DDL = (
    "gold_record_id string, bronze_record_id string, batch_id string, source_row_number bigint, bron_object_key string, "
    "bron_bestandsnaam string, batch_ingestietijdstip timestamp, id_meetlocatie string, ndw_index string, "
    "start_meetperiode timestamp_ntz, eind_meetperiode timestamp_ntz, meetdatum date, meetuur smallint, "
    "meetduur_minuten decimal(18,6), is_volledig_uur boolean, rijstrook_rijbaan string, voertuigcategorie string, "
    "is_totaalverkeer boolean, gem_intensiteit decimal(18,6), gem_snelheid decimal(18,6), gewogen_gem_snelheid decimal(18,6), "
    "waarnemingen_intensiteit decimal(18,6), waarnemingen_snelheid decimal(18,6), gebruikte_minuten_intensiteit decimal(18,6), "
    "gebruikte_minuten_snelheid decimal(18,6), intensiteit_bruikbaar boolean, snelheid_bruikbaar boolean, "
    "kwaliteitsstatus string, data_error_intensiteit smallint, data_error_snelheid smallint, technical_exclusion string, "
    "traffic_flow_deviation_exclusions string"
)


def fact_row(site, lane, start, flow=None, speed=None, full=True, flow_ok=True, speed_ok=True, category="anyVehicle", index="1"):
    end = start + dt.timedelta(minutes=60 if full else 30)
    row = dict.fromkeys(FACT_COLUMNS)
    row.update(
        gold_record_id=f"{site}|{lane}|{start}|{category}",
        batch_id="b",
        source_row_number=1,
        id_meetlocatie=site,
        ndw_index=index,
        start_meetperiode=start,
        eind_meetperiode=end,
        meetdatum=start.date(),
        meetuur=start.hour,
        meetduur_minuten=Decimal(60 if full else 30),
        is_volledig_uur=full,
        rijstrook_rijbaan=lane,
        voertuigcategorie=category,
        is_totaalverkeer=category == "anyVehicle",
        gem_intensiteit=None if flow is None else Decimal(str(flow)),
        gem_snelheid=None if speed is None else Decimal(str(speed)),
        waarnemingen_snelheid=Decimal(10),
        intensiteit_bruikbaar=flow_ok and flow is not None,
        snelheid_bruikbaar=speed_ok and speed is not None,
        kwaliteitsstatus="bruikbaar",
    )
    return tuple(row[c] for c in FACT_COLUMNS)


@pytest.fixture(scope="module")
def outage_fact(spark):
    t0 = dt.datetime(2025, 3, 30, 0, 0)
    def h(n):
        return t0 + dt.timedelta(hours=n)

    rows = [
        # S1/lane1: good 0,1; bad 2 (flow unusable); missing 3; good 4; partial hour 5; last row 6 bad
        fact_row("S1", "lane1", h(0), 10), fact_row("S1", "lane1", h(1), 10), fact_row("S1", "lane1", h(2), 10, flow_ok=False),
        fact_row("S1", "lane1", h(4), 10), fact_row("S1", "lane1", h(5), 10, full=False), fact_row("S1", "lane1", h(6), None),
        # S1/NULL lane: never good
        fact_row("S1", None, h(1), None), fact_row("S1", None, h(3), None),
        # S2: one good hour only
        fact_row("S2", "lane1", h(2), 5),
        # not total traffic: ignored
        fact_row("S2", "lane1", h(9), 5, category="short"),
    ]
    return spark.createDataFrame(rows, FACT_DDL)


def brute_outages(rows):
    series = {}
    for r in rows:
        if not r["is_totaalverkeer"] or r["start_meetperiode"] is None:
            continue
        key = (r["id_meetlocatie"], r["ndw_index"], r["rijstrook_rijbaan"])
        slot = r["start_meetperiode"].replace(minute=0, second=0, microsecond=0)
        s = series.setdefault(key, {"slots": set(), "good": set()})
        s["slots"].add(slot)
        if r["is_volledig_uur"] and r["intensiteit_bruikbaar"]:
            s["good"].add(slot)
    out = set()
    for key, s in series.items():
        t, last = min(s["slots"]), max(s["slots"])
        run_start, run_len = None, 0
        while t <= last:
            if t in s["good"]:
                if run_len:
                    out.add((*key, run_start, run_len))
                run_start, run_len = None, 0
            else:
                run_start = run_start or t
                run_len += 1
            t += dt.timedelta(hours=1)
        if run_len:
            out.add((*key, run_start, run_len))
    return out


def test_outage_intervals_brute_force(outage_fact):
    got = {tuple(r) for r in analytics.outage_intervals(outage_fact).collect()}
    assert got == brute_outages(outage_fact.collect())
    assert ("S1", "1", None, dt.datetime(2025, 3, 30, 1), 3) in got


def test_outage_intervals_random(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 10, 26, 20)
    rows = []
    for site in ("A", "B", "C"):
        for n in range(80):
            if rnd.random() < 0.7:
                rows.append(fact_row(site, rnd.choice(["lane1", None]), t0 + dt.timedelta(hours=n), rnd.choice([None, 5, 7]),
                                     full=rnd.random() < 0.9))
    df = spark.createDataFrame(rows, FACT_DDL)
    got = {tuple(r) for r in analytics.outage_intervals(df).collect()}
    assert got == brute_outages(df.collect())


def test_correlation_and_regression_match_numpy(spark):
    rnd = random.Random(3)
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    truth = {}
    for site, n in (("S1", 50), ("S2", 2), ("S3", 1)):
        xs, ys = [], []
        for i in range(n):
            x = rnd.randint(0, 500)
            y = round(100 - 0.05 * x + rnd.gauss(0, 3), 2)
            xs.append(x)
            ys.append(y)
            rows.append(fact_row(site, "lane1", t0 + dt.timedelta(hours=i), x, y))
        truth[site] = (np.array(xs, float), np.array(ys, float))
    # constant flow: no line
    rows += [fact_row("S4", "lane1", t0 + dt.timedelta(hours=i), 10, 50 + i) for i in range(3)]
    df = spark.createDataFrame(rows, FACT_DDL)
    corr = {r["id_meetlocatie"]: r for r in analytics.speed_flow_correlation(df).collect()}
    reg = {r["id_meetlocatie"]: r for r in analytics.speed_flow_regression(df).collect()}
    x, y = truth["S1"]
    assert math.isclose(corr["S1"]["correlation"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    slope, icpt = np.polyfit(x, y, 1)
    assert math.isclose(reg["S1"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(reg["S1"]["intercept"], icpt, rel_tol=1e-9)
    assert math.isclose(reg["S1"]["r2"], np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-9)
    assert corr["S3"]["correlation"] is None and reg["S3"]["slope"] is None
    assert corr["S4"]["correlation"] is None and reg["S4"]["slope"] is None and reg["S4"]["n"] == 3


def test_flow_anomalies_brute_force(spark):
    t0 = dt.datetime(2025, 1, 6, 8)  # a Monday
    flows = [100, 102, 98, 101, 99, 100, 103, 97, 100, 101, 99, 98, 102, 100, 101, 99, 100, 98, 102, 500]
    rows = [fact_row("S1", "lane1", t0 + dt.timedelta(weeks=i), f) for i, f in enumerate(flows)]
    df = spark.createDataFrame(rows, FACT_DDL)
    got = analytics.flow_anomalies(df).collect()
    m, s = np.mean(flows), np.std(flows)
    expected = [f for f in flows if abs(f - m) > 3 * s]
    assert [int(r["gem_intensiteit"]) for r in got] == expected
    assert math.isclose(got[0]["z"], (500 - m) / s, rel_tol=1e-9)


def test_approximations_within_bounds(spark, sf001):
    from roadlake.plans import jobs

    fact = jobs.hourly_fact(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("id_meetlocatie", F.trunc("meetdatum", "month")).agg(F.count_distinct("gold_record_id")).collect()}
    for r in approx.approx_hourly_records(fact).collect():
        e = exact[(r["id_meetlocatie"], r["maand"])]
        assert abs(r["approx_records"] - e) <= 0.05 * e
    rows = fact.where(F.col("is_totaalverkeer") & F.col("is_volledig_uur") & F.col("intensiteit_bruikbaar") & F.col("id_meetlocatie").isNotNull())
    values = {}
    for r in rows.select("id_meetlocatie", "gem_intensiteit").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for r in approx.approx_flow_quantiles(fact).collect():
        xs = sorted(values[r["id_meetlocatie"]])
        n = len(xs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(xs) if v == got]
            lo = xs[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = xs[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            assert any(abs(k - target) <= 0.01 * n for k in ranks) or lo <= got <= hi


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("c", "d"), ("q", "q")]
    nodes = ["a", "b", "c", "d", "x", "y", "z", "q"]
    comp = graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "u string, v string")
    )
    got = {r["node"]: r["component"] for r in comp.collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z", "q": "q"}


def test_long_chain_components(spark):
    n = 300
    ids = [f"s{i:04d}" for i in range(n)]
    rnd = random.Random(5)
    order = ids[:]
    rnd.shuffle(order)
    registry = spark.createDataFrame(
        [(order[i], order[i - 1] if i else None, order[i + 1] if i + 1 < n else None) for i in range(n)],
        "id_meetlocatie string, voorganger string, opvolger string",
    )
    out = graph.site_chain_components(registry).collect()
    assert {r["component"] for r in out} == {min(ids)}
    assert {r["component_size"] for r in out} == {n}


def _plain_jams(rows, neighbours):
    """Jams hour by hour: spread from one slow hour to the next until nothing is added."""
    speeds = {}
    for site, start, speed in rows:
        speeds.setdefault((site, start), []).append(speed)
    speeds = {k: round(sum(v) / len(v), 6) for k, v in speeds.items()}
    slow = {}
    for site in {s for s, _ in speeds}:
        own = sorted(v for (s, _), v in speeds.items() if s == site)
        usual = own[math.ceil(len(own) / 2) - 1]
        slow.update({k: v for k, v in speeds.items() if k[0] == site and v < 0.8 * usual - 1e-9})
    jams, left = [], set(slow)
    while left:
        jam, todo = set(), [left.pop()]
        while todo:
            site, start = node = todo.pop()
            jam.add(node)
            near = {(site, start + dt.timedelta(hours=h)) for h in (-1, 1)}
            near |= {(b if a == site else a, start) for a, b in neighbours if site in (a, b)}
            todo += near & left
            left -= near
        first, site = min((start, site) for site, start in jam)
        jams.append((first, site, max(s for _, s in jam), len({s for s, _ in jam}), len(jam), min(slow[n] for n in jam)))
    return sorted(jams)


def test_traffic_jams_equal_a_plain_search(spark):
    rnd = random.Random(21)
    sites = [f"S{i}" for i in range(6)]
    fact, rows = [], []
    for site in sites:
        for hour in range(150):
            for lane in ("lane1", "lane2")[: rnd.randint(0, 2)]:
                start = dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour, minutes=30 * (rnd.random() < 0.1))
                speed = rnd.choice([30, 79, 80, 100, 100, 100, 120])
                fact.append(fact_row(site, lane, start, 10, speed))
                rows.append((site, start, speed))
    fact.append(fact_row(None, "lane1", dt.datetime(2025, 1, 1), 10, 1))
    # S4 and S5 stand alone; the first link is given from both ends, and S3 names itself.
    registry = [("S0", None, "S1"), ("S1", "S0", "S2"), ("S3", "S2", "S3"), ("S4", None, None), ("S5", None, "unknown")]
    table = spark.createDataFrame(registry, "id_meetlocatie string, voorganger string, opvolger string")
    found = road_events.traffic_jams(spark.createDataFrame(fact, FACT_DDL), table).collect()
    expected = _plain_jams(rows, [("S0", "S1"), ("S1", "S2"), ("S2", "S3")])
    assert sorted((*r[:5], float(r[5])) for r in found) == expected
    assert max(r["sites"] for r in found) > 1


def test_flow_forecast_recovers_weekly_pattern(spark):
    t0 = dt.datetime(2025, 1, 6)  # a Monday
    rows = []
    for d in range(28):
        for h in range(24):
            start = t0 + dt.timedelta(days=d, hours=h)
            rows.append(fact_row("S1", "lane1", start, 100 + 10 * start.weekday() + h))
    out = learning.flow_forecast(spark.createDataFrame(rows, FACT_DDL)).collect()
    assert len(out) == 7 * 24
    for r in out:
        assert r["forecast_date"] > dt.date(2025, 2, 2)
        expected = 100 + 10 * r["forecast_date"].weekday() + r["meetuur"]
        assert math.isclose(r["forecast_flow"], expected, rel_tol=1e-9)


def test_flow_forecast_starts_after_the_last_delivery_of_all_series(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [fact_row("old", None, t0 + dt.timedelta(hours=h), 10 + h % 24) for h in range(48)]
    rows += [fact_row("new", "lane1", dt.datetime(2025, 3, 5, 7), 50), fact_row("none", "lane1", t0, 5, flow_ok=False)]
    out = learning.flow_forecast(spark.createDataFrame(rows, FACT_DDL)).collect()
    assert {r["forecast_date"] for r in out} == {dt.date(2025, 3, d) for d in range(6, 13)}
    assert len({(r["id_meetlocatie"], r["forecast_start"]) for r in out}) == len(out) == 3 * 7 * 24
    for r in out:
        flow, basis, hours = {
            "old": (10 + r["meetuur"], "hour_of_week" if r["forecast_date"].weekday() < 2 else "hour_of_day",
                    1 if r["forecast_date"].weekday() < 2 else 2),
            "new": (50, "hour_of_week" if r["forecast_start"] == dt.datetime(2025, 3, 12, 7) else
                    "hour_of_day" if r["meetuur"] == 7 else "series_mean", 1),
            "none": (None, None, 0),
        }[r["id_meetlocatie"]]
        assert r["forecast_flow"] == (None if flow is None else pytest.approx(flow))
        assert (r["basis"], r["training_hours"]) == (basis, hours)


def test_speed_imputation_beats_the_mean_per_category(spark):
    # Cars slow down with their flow, lorries do not; every fifth speed is hidden.
    rnd = random.Random(12)
    lines = {"car": (120, -0.03), "lorry": (80, 0.0), None: (60, 0.01)}
    rows, hidden, known = [], {}, []
    for i in range(600):
        category = rnd.choice(list(lines))
        flow = rnd.randint(0, 2000)
        speed = round(lines[category][0] + lines[category][1] * flow + rnd.uniform(-1, 1), 2)
        row = fact_row("S1", "lane1", dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), flow, speed, speed_ok=i % 5 > 0, category=category)
        rows.append(row)
        if i % 5:
            known.append(speed)
        else:
            hidden[row[FACT_COLUMNS.index("gold_record_id")]] = speed
    out = learning.speed_imputation(spark.createDataFrame(rows, FACT_DDL)).collect()
    mean = sum(known) / len(known)
    errors = [abs(r["imputed_snelheid"] - hidden[r["gold_record_id"]]) for r in out]
    assert len(errors) == len(hidden)
    assert sum(errors) / len(errors) < 2 < sum(abs(mean - s) for s in hidden.values()) / len(hidden)


def test_speed_imputation_held_out(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2025, 1, 1)
    rows, hidden = [], {}
    for i in range(400):
        flow = rnd.randint(0, 2000)
        speed = round(110 - 0.02 * flow, 2)
        start = t0 + dt.timedelta(hours=i)
        if i % 5 == 0:
            rows.append(fact_row("S1", "lane1", start, flow, speed, speed_ok=False))
            hidden[f"S1|lane1|{start}|anyVehicle"] = speed
        else:
            rows.append(fact_row("S1", "lane1", start, flow, speed))
    out = learning.speed_imputation(spark.createDataFrame(rows, FACT_DDL)).collect()
    assert len(out) == len(hidden)
    err = [abs(r["imputed_snelheid"] - hidden[r["gold_record_id"]]) for r in out]
    assert max(err) < 0.5


def test_error_classifier_beats_majority_on_learnable_errors(spark):
    rnd = random.Random(13)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):
        err = rnd.random() < 0.2
        flow = rnd.randint(1000, 2000) if err else rnd.randint(0, 900)
        r = list(fact_row("S1", "lane1", t0 + dt.timedelta(hours=i), flow, 90))
        r[FACT_COLUMNS.index("data_error_intensiteit")] = 1 if err else 0
        r[FACT_COLUMNS.index("gold_record_id")] = f"k{i}"
        rows.append(tuple(r))
    out = learning.error_code_classifier(spark.createDataFrame(rows, FACT_DDL)).first()
    assert out["auc"] > 0.95
    assert out["accuracy"] > out["majority_accuracy"]


def test_approx_distinct_keys_within_bounds(spark, sf001):
    from roadlake.contract import NATURAL_KEY
    from roadlake.plans import jobs

    silver = jobs.silver_measurements(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in silver.groupBy(F.trunc("meetdatum", "month"))
        .agg(F.count_distinct(F.to_json(F.array(*(F.col(c).cast("string") for c in NATURAL_KEY)))))
        .collect()
    }
    out = approx.approx_distinct_keys(silver).collect()
    assert {r["maand"] for r in out} == set(exact)
    for r in out:
        assert abs(r["approx_keys"] - exact[r["maand"]]) <= 0.05 * exact[r["maand"]]

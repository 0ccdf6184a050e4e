"""Revisions and corrections against a plain replay of the batches."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from roadlake.contract import NATURAL_KEY, TEST_EXPORT_NAME
from roadlake.operators import dedup, kpis, revisions
from roadlake.plans import jobs


@pytest.fixture(scope="module")
def silver(spark, sf001):
    """Two batches get one registration time, so that row numbers decide between them."""
    rows = jobs.silver_measurements(spark, sf001)
    tied = [r["batch_id"] for r in rows.groupBy("batch_id").count().orderBy(F.desc("count")).limit(2).collect()]
    first = rows.where(F.col("batch_id").isin(tied)).agg(F.min("batch_ingestietijdstip")).first()[0]
    return rows.withColumn("batch_ingestietijdstip", F.when(F.col("batch_id").isin(tied), F.lit(first)).otherwise(F.col("batch_ingestietijdstip")))


def test_revisions_equal_a_replay_of_all_publications(silver):
    batches = dedup.exclude_source_files(silver).select("batch_ingestietijdstip", "batch_id").distinct().collect()
    expected, before, seen = [], {}, []
    for _, batch in sorted(map(tuple, batches)):
        seen.append(batch)
        published = kpis.daily_totals(dedup.hourly_fact(silver.where(F.col("batch_id").isin(seen))))
        after = {tuple(r)[:4]: tuple(r)[4:] for r in published.select(*kpis.DAILY_TOTAL_KEY, *revisions.FIGURES).collect()}
        for key, old in before.items():
            if old != after[key]:
                expected.append((batch, *key, *(value for pair in zip(old, after[key]) for value in pair)))
        before = after
    found = [tuple(r) for r in revisions.kpi_revisions(silver).collect()]
    assert len(expected) > 10
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def _plain_drift(rows):
    versions = defaultdict(dict)
    for r in rows:
        rank = (r["batch_ingestietijdstip"], r["source_row_number"], r["batch_id"])
        own = versions[tuple(r[c] for c in NATURAL_KEY)]
        if r["batch_id"] not in own or own[r["batch_id"]][0] < rank:
            own[r["batch_id"]] = (rank, r["gem_intensiteit"], r["gem_snelheid"])
    changes = defaultdict(list)
    for own in versions.values():
        ranked = sorted(own.values(), reverse=True)
        for new, old in zip(ranked, ranked[1:]):
            changes[new[0][2]].append([None if None in (a, b) else a - b for a, b in zip(new[1:], old[1:])])
    out = {}
    for batch, found in changes.items():
        out[batch] = [len(found)]
        for measure in (0, 1):
            values = sorted(c[measure] for c in found if c[measure] is not None)
            n = len(values)
            mean = (sum(values) / n).quantize(Decimal("0.000001"), ROUND_HALF_UP) if n else None
            out[batch] += [n, sum(v > 0 for v in values), sum(v < 0 for v in values), mean]
            out[batch] += [values[-(-p * n // 100) - 1] if n else None for p in (10, 50, 90)]
    return out


def test_drift_equals_a_plain_version(silver):
    rows = [r for r in silver.collect() if r["bron_bestandsnaam"] != TEST_EXPORT_NAME]
    found = {r["batch_id"]: list(r)[1:] for r in revisions.value_drift(silver).collect()}
    assert found == _plain_drift(rows) and len(found) > 1


def test_drift_of_rows_without_a_comparable_value(silver):
    emptied = silver.withColumn("gem_snelheid", F.lit(None).cast("decimal(18,6)"))
    found = revisions.value_drift(emptied).collect()
    assert found and all(list(r)[9:] == [0, 0, 0, None, None, None, None] for r in found)
    assert revisions.value_drift(silver.limit(0)).count() == revisions.kpi_revisions(silver.limit(0)).count() == 0

"""The layer relations equal their reference SQL, run in DuckDB, row for row."""

from __future__ import annotations

import pytest

from roadlake.operators import dedup, kpis, quality, staging
from roadlake.plans import jobs

from sql_comparison import assert_matches_sql

CASES = [
    ("staging_view", jobs.staging_view, staging.STAGING_VIEW_SQL),
    ("silver_measurements", jobs.silver_measurements, quality.SILVER_MEASUREMENTS_SQL),
    ("site_profile", jobs.site_profile, quality.SITE_PROFILE_SQL),
    ("status_profile", jobs.status_profile, quality.STATUS_PROFILE_SQL),
    ("period_order_violations", jobs.period_order_violations, quality.PERIOD_ORDER_VIOLATIONS_SQL),
    ("required_field_violations", jobs.required_field_violations, quality.REQUIRED_FIELD_VIOLATIONS_SQL),
    ("hourly_fact", jobs.hourly_fact, dedup.HOURLY_FACT_SQL),
    ("daily_totals", jobs.daily_totals, kpis.DAILY_TOTALS_SQL),
    ("daily_by_category", jobs.daily_by_category, kpis.DAILY_BY_CATEGORY_SQL),
    ("daily_quality", jobs.daily_quality, kpis.DAILY_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_layer_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)

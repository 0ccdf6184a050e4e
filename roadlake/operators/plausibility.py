"""Plausibility tests of graded measurements: fields in range, usable values with observations, a unique grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.sql import layer_sql

# Payload fields that the tests need besides the graded columns.
PAYLOAD_FIELDS = ("start_locatie_latitude", "start_locatie_longitude", "spreiding_intensiteit", "spreiding_snelheid", "rijrichting")
GRAIN = ("id_meetlocatie", "start_meetperiode", "eind_meetperiode", "rijrichting", "rijstrook_rijbaan", "voertuigcategorie")

# Optional sign, digits, and a fraction.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def is_negative(text: Column) -> Column:
    """Whether the text of a number stands for less than zero; -0 does not."""
    return text.rlike("^-.*[1-9]")


def _outside(text: Column, limit: int) -> Column:
    return F.coalesce(F.abs(text.try_cast("decimal(38,18)")) > limit, F.lit(True))


def row_tests() -> dict[str, tuple[Column, Column]]:
    """For every test of single rows, which rows it checks and which of these fail."""
    tests = {}
    for field, limit in (("start_locatie_latitude", 90), ("start_locatie_longitude", 180)):
        tests[field] = (F.col(field).isNotNull(), ~is_number(F.col(field)) | _outside(F.col(field), limit))
    for field in ("spreiding_intensiteit", "spreiding_snelheid"):
        tests[field] = (F.col(field).isNotNull(), ~is_number(F.col(field)) | is_negative(F.col(field)))
    for measure in ("intensiteit", "snelheid"):
        for field in (f"waarnemingen_{measure}", f"gebruikte_minuten_{measure}"):
            tests[field] = (F.col(field).isNotNull(), F.col(field) < 0)
        without = (F.col(f"waarnemingen_{measure}") == 0) | (F.col(f"gebruikte_minuten_{measure}") == 0)
        tests[f"{measure}_zonder_waarneming"] = (F.col(f"{measure}_bruikbaar"), without)
    return tests


def failing_rows(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """``test`` and ``bronze_record_id`` of every failure. Both tables carry :data:`PAYLOAD_FIELDS`."""
    names = F.array_compact(F.array(*(F.when(checked & failed, F.lit(name)) for name, (checked, failed) in row_tests().items())))
    single = silver.select(F.explode(names).alias("test"), "bronze_record_id")
    shared = fact.select("bronze_record_id", F.count("*").over(Window.partitionBy(*GRAIN)).alias("n")).where("n > 1")
    return single.unionByName(shared.select(F.lit("grain").alias("test"), "bronze_record_id"))


def plausibility_report(silver: DataFrame, fact: DataFrame, failures: DataFrame) -> DataFrame:
    """Rows checked and failures of every test, 0 and 0 for a test without rows."""
    tests = row_tests()
    counts = silver.agg(*(F.count_if(checked).alias(name) for name, (checked, _) in tests.items()))
    entries = [F.struct(F.lit(name).alias("test"), F.col(name).alias("rows_checked")) for name in tests]
    checked = counts.select(F.inline(F.array(*entries))).unionByName(fact.agg(F.lit("grain").alias("test"), F.count("*").alias("rows_checked")))
    failed = failures.groupBy("test").agg(F.count("*").alias("failures"))
    return checked.join(failed, "test", "left").select("test", "rows_checked", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def _range_sql(field: str, limit: int) -> str:
    return f"abs(try_cast({field} AS DOUBLE)) <= {limit}"


# One row per test: its name, the table, which rows it checks and which of them pass.
_TESTS_SQL = [
    ("start_locatie_latitude", "start_locatie_latitude IS NOT NULL", f"{_range_sql('start_locatie_latitude', 90)} AND start_locatie_latitude NOT SIMILAR TO '.*[a-zA-Z ].*'"),
    ("start_locatie_longitude", "start_locatie_longitude IS NOT NULL", f"{_range_sql('start_locatie_longitude', 180)} AND start_locatie_longitude NOT SIMILAR TO '.*[a-zA-Z ].*'"),
    *((f, f"{f} IS NOT NULL", f"try_cast({f} AS DOUBLE) >= 0 AND {f} NOT SIMILAR TO '.*[a-zA-Z ].*'") for f in ("spreiding_intensiteit", "spreiding_snelheid")),
    *((f, f"{f} IS NOT NULL", f"{f} >= 0") for f in (
        "waarnemingen_intensiteit", "waarnemingen_snelheid", "gebruikte_minuten_intensiteit", "gebruikte_minuten_snelheid")),
    *((f"{m}_zonder_waarneming", f"{m}_bruikbaar", f"coalesce(waarnemingen_{m}, 1) <> 0 AND coalesce(gebruikte_minuten_{m}, 1) <> 0")
      for m in ("intensiteit", "snelheid")),
]

PLAUSIBILITY_SUITE_SQL = layer_sql(
    ", texts AS (SELECT s.*, "
    + ", ".join(f"nullif(trim(r.source_payload['{f}'], ' '), '') AS {f}" for f in PAYLOAD_FIELDS)
    + """ FROM silver s JOIN raw_once r USING (batch_id, source_row_number)),
grain AS (
  SELECT count(*) OVER (PARTITION BY t.id_meetlocatie, t.start_meetperiode, t.eind_meetperiode, t.rijrichting,
                                     t.rijstrook_rijbaan, t.voertuigcategorie) AS n
  FROM texts t JOIN fact f USING (bronze_record_id)
)
SELECT 'grain' AS test, count(*) AS rows_checked, count(*) FILTER (WHERE n > 1) AS failures FROM grain
"""
    + "\n".join(
        f"UNION ALL SELECT '{name}', count(*), count(*) FILTER (WHERE NOT coalesce({passed}, false)) FROM texts WHERE {checked}"
        for name, checked, passed in _TESTS_SQL
    )
)

"""Data-quality checks. Each check counts violations; zero is a pass.

The checks of one relation run as one aggregation for all not-null,
accepted-value and row-predicate tests, plus one grouped count per unique
column, so a relation is scanned a handful of times however many tests it has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.contract import BATCH_STATUSES, QUALITY_STATUSES, TEST_EXPORT_NAME, TOTAL_CATEGORY

RESULT_COLUMNS = ("relation", "test", "column_name", "failures")


@dataclass(frozen=True)
class TableChecks:
    """The tests of one relation."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # name -> builder of a predicate that is true on a violating row
    row_tests: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    # (column, parent relation name, parent column) foreign keys
    relationships: Sequence[tuple[str, str, str]] = ()

    def count(self) -> int:
        return (
            len(self.not_null) + len(self.unique) + len(self.accepted) + len(self.row_tests) + len(self.relationships)
        )


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values occurring more than once, with their counts."""
    keyed = df.where(F.greatest(*(F.col(c).isNotNull() for c in cols)) if len(cols) > 1 else F.col(cols[0]).isNotNull())
    return keyed.groupBy(*cols).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows with a non-NULL value outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti")


def period_order_violation() -> Column:
    """Period start not before its end; zero-length periods fail too."""
    return F.col("start_meetperiode") >= F.col("eind_meetperiode")


def total_flag_violation() -> Column:
    """``is_totaalverkeer`` disagrees with the category being the total; no category is not the total."""
    return ~F.col("is_totaalverkeer").eqNullSafe(F.col("voertuigcategorie").eqNullSafe(F.lit(TOTAL_CATEGORY)))


def test_file_violation() -> Column:
    return F.col("bron_bestandsnaam") == F.lit(TEST_EXPORT_NAME)


def total_row_violation() -> Column:
    return F.col("voertuigcategorie") == F.lit(TOTAL_CATEGORY)


# The test suite of every relation, by relation name.
SUITE: dict[str, TableChecks] = {
    "ingest_batches": TableChecks(
        not_null=("batch_id", "bron_object_key", "status"),
        unique=("batch_id", "bron_object_key"),
        accepted={"status": BATCH_STATUSES},
    ),
    "raw_records": TableChecks(
        not_null=("batch_id", "source_row_number", "source_payload"),
        relationships=(("batch_id", "ingest_batches", "batch_id"),),
    ),
    "silver_measurements": TableChecks(
        not_null=(
            "bronze_record_id",
            "batch_id",
            "source_row_number",
            "id_meetlocatie",
            "start_meetperiode",
            "eind_meetperiode",
            "kwaliteitsstatus",
        ),
        unique=("bronze_record_id",),
        accepted={"kwaliteitsstatus": QUALITY_STATUSES},
        row_tests={"period_order": period_order_violation},
    ),
    "site_profile": TableChecks(not_null=("id_meetlocatie", "ndw_index")),
    "status_profile": TableChecks(not_null=("meetdatum", "kwaliteitsstatus")),
    "hourly_fact": TableChecks(
        not_null=(
            "gold_record_id",
            "id_meetlocatie",
            "ndw_index",
            "start_meetperiode",
            "eind_meetperiode",
            "is_totaalverkeer",
            "kwaliteitsstatus",
        ),
        unique=("gold_record_id",),
        row_tests={"total_flag": total_flag_violation, "no_test_file": test_file_violation},
    ),
    "daily_totals": TableChecks(not_null=("meetdatum", "id_meetlocatie")),
    "daily_by_category": TableChecks(
        not_null=("meetdatum", "id_meetlocatie", "voertuigcategorie"),
        row_tests={"no_total": total_row_violation},
    ),
    "daily_quality": TableChecks(not_null=("meetdatum",), unique=("meetdatum",)),
}


def _result(relation: str, test: str, column: str, failures: Column) -> Column:
    return F.struct(
        F.lit(relation).alias("relation"),
        F.lit(test).alias("test"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def run_checks(
    relation: str,
    df: DataFrame,
    checks: TableChecks | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Failure count of every test of one relation, one row per test."""
    checks = checks or SUITE[relation]
    parents = parents or {}
    # Not-null, accepted-value and row tests: a single aggregation.
    single: list[tuple[str, str, Column]] = []
    for c in checks.not_null:
        single.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in checks.accepted.items():
        single.append(("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values))))
    for name, violation in checks.row_tests.items():
        single.append((name, "", F.count_if(F.coalesce(violation(), F.lit(False)))))
    parts: list[DataFrame] = []
    if single:
        agg = df.agg(*(expr.alias(f"_t{i}") for i, (_, _, expr) in enumerate(single)))
        parts.append(
            agg.select(
                F.explode(F.array(*(_result(relation, t, c, F.col(f"_t{i}")) for i, (t, c, _) in enumerate(single))))
                .alias("r")
            ).select("r.*")
        )
    for c in checks.unique:
        dup = check_unique(df, [c]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(dup.select(_result(relation, "unique", c, F.col("n")).alias("r")).select("r.*"))
    for child_col, parent_name, parent_col in checks.relationships:
        orphans = check_relationship(df, parents[parent_name], child_col, parent_col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(orphans.select(_result(relation, "relationship", child_col, F.col("n")).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

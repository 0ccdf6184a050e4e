"""Column expressions shared by the layers. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.contract import TOTAL_CATEGORY


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only) and turn empty text into NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def payload_field(payload: str | Column, key: str) -> Column:
    """Cleaned text of one payload key; NULL when the key is absent."""
    return clean_text(F.try_element_at(col_(payload), F.lit(key)))


def lineage_key(batch_id: str | Column, row_number: str | Column) -> Column:
    """Lower-case hex MD5 of ``<batch_id>:<row number>``."""
    return F.md5(F.concat(col_(batch_id), F.lit(":"), col_(row_number).cast("string")))


def key_hash(cols: Sequence[str]) -> Column:
    """Null-safe hash of a key: MD5 of the JSON array of the values as text.

    JSON keeps NULL positions, so (NULL, 'a') and ('a', NULL) differ; a plain
    separator join would drop the NULLs and merge such keys.
    """
    return F.md5(F.to_json(F.array(*(F.col(c).cast("string") for c in cols))))


def has_token(list_col: str | Column, token: str) -> Column:
    """True when a comma list holds ``token`` exactly (case-sensitive, untrimmed); never NULL."""
    return F.coalesce(F.array_contains(F.split(col_(list_col), ","), F.lit(token)), F.lit(False))


def non_negative(c: str | Column) -> Column:
    """The value when zero or positive; negative values mark 'not measured' and become NULL."""
    return F.when(col_(c) >= 0, col_(c))


def is_total(category: str | Column) -> Column:
    """True exactly when the category is the total-traffic category; false for NULL."""
    return F.coalesce(col_(category) == F.lit(TOTAL_CATEGORY), F.lit(False))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in fractional minutes as decimal(18,6), on zone-less wall-clock values.

    The difference of two zone-less timestamps is a day-time interval, whose
    fields are read out without any session time zone, so the repeated or
    skipped hour of a daylight-saving change is always 60 minutes.
    """
    iv = col_(end) - col_(start)

    def part(name: str) -> Column:
        return F.extract(F.lit(name), iv).cast("decimal(38,6)")

    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return (minutes + part("SECOND") / F.lit(60).cast("decimal(2,0)")).cast("decimal(18,6)")


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def exact_mean(total: Column, n: Column, scale: int = 6, precision: int = 18) -> Column:
    """Sum over count in decimal arithmetic, rounded half-up; NULL over no rows."""
    q = F.try_divide(total, F.when(n > 0, n).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def percentage(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """100 * n / d rounded half-up to ``scale`` decimals; NULL when d is 0."""
    n = numerator.cast("decimal(20,0)") * F.lit(100).cast("decimal(20,0)")
    d = F.when(denominator > 0, denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal({3 + scale},{scale})")


def ratio_double(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator).cast("double"))


def month_start(date_col: str | Column) -> Column:
    return F.trunc(col_(date_col), "month")


def calendar_columns(date_col: str = "meetdatum") -> dict[str, Column]:
    """Calendar year, month, ISO-8601 week and ISO weekday (Monday is 1), as smallints.

    The year is the calendar year while the week is ISO, so 2024-12-30 is
    year 2024, week 1.
    """
    d = F.col(date_col)
    return {
        "meetjaar": F.year(d).cast("smallint"),
        "meetmaand": F.month(d).cast("smallint"),
        "iso_week": F.weekofyear(d).cast("smallint"),
        "weekdag_iso": (F.weekday(d) + 1).cast("smallint"),
    }

"""What deliveries really hold: a profile of every field, and their times at clock changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.contract import NATURAL_KEY
from roadlake.functions.columns import clean_text, key_hash
from roadlake.operators.audits import TIMESTAMP_TEXT
from roadlake.operators.sql import layer_sql

#: Fields with at most this many different values are listed as codes.
MAX_CODES = 20


def field_profile(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per field name in the raw rows of loaded batches: occurrence, filling, type, range and codes.

    Values are grouped by field and text before anything is counted, so a
    field's statistics are taken over its different values only, and codes are
    gathered only for fields that have few.
    """
    rows = raw.join(ledger.where("status = 'loaded'").select("batch_id"), "batch_id", "left_semi")
    fields = rows.select("batch_id", F.explode("source_payload").alias("field", "text"))
    values = fields.groupBy("field", "batch_id", clean_text("text").alias("value")).agg(F.count("*").alias("n"))
    batches = values.groupBy("field", "batch_id").agg(F.lit(1).alias("one")).groupBy("field").agg(F.count("*").alias("batches"))
    known = values.groupBy("field", "value").agg(F.sum("n").alias("n"))

    value = F.col("value")
    number = F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), value.try_cast("double"))
    fits = {
        "integer": value.rlike(r"^[+-]?[0-9]+\z"),
        "decimal": number.isNotNull(),
        "timestamp": value.rlike(TIMESTAMP_TEXT) & value.try_cast("timestamp_ntz").isNotNull(),
    }
    profile = known.groupBy("field").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        *(F.every(F.when(value.isNotNull(), ok)).alias(f"_{name}") for name, ok in fits.items()),
        F.min(number).alias("_min"),
        F.max(number).alias("_max"),
    )
    kind = F.when(F.col("distinct_values") > 0, F.coalesce(*(F.when(F.col(f"_{n}"), n) for n in fits), F.lit("text")))
    few = profile.where(F.col("distinct_values").between(1, MAX_CODES)).select("field")
    codes = known.where("value is not null").join(few, "field", "left_semi").groupBy("field").agg(
        F.array_sort(F.collect_list("value")).alias("codes"))

    def of_numbers(figure: str) -> Column:
        return F.when(F.col("type").isin("integer", "decimal"), F.col(figure))

    return profile.join(batches, "field").join(codes, "field", "left").withColumn("type", kind).select(
        "field", "batches", "row_count", "filled", (F.col("filled") == rows.agg(F.count("*")).scalar()).alias("required"),
        "distinct_values", "type", of_numbers("_min").alias("min_value"), of_numbers("_max").alias("max_value"), "codes")


FIELD_PROFILE_SQL = r"""
WITH loaded AS (SELECT r.* FROM raw_records r JOIN ingest_batches b ON r.batch_id = b.batch_id AND b.status = 'loaded'),
entries AS (SELECT batch_id, unnest(map_entries(source_payload)) AS e FROM loaded),
texts AS (SELECT batch_id, e.key AS field, nullif(trim(e.value, ' '), '') AS v FROM entries),
typed AS (
  SELECT field, count(DISTINCT batch_id) AS batches, count(*) AS row_count, count(v) AS filled, count(DISTINCT v) AS distinct_values,
    CASE WHEN count(v) = 0 THEN NULL
         WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
         WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                       AND try_cast(v AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
         ELSE 'text' END AS type,
    min(try_cast(v AS DOUBLE)) AS lo, max(try_cast(v AS DOUBLE)) AS hi, list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS vs
  FROM texts GROUP BY field)
SELECT field, batches, row_count, filled, filled = (SELECT count(*) FROM loaded) AS required, distinct_values, type,
       CASE WHEN type IN ('integer', 'decimal') THEN lo END AS min_value, CASE WHEN type IN ('integer', 'decimal') THEN hi END AS max_value,
       CASE WHEN distinct_values BETWEEN 1 AND 20 THEN vs END AS codes
FROM typed
"""


def clock_change_audit(silver: DataFrame) -> DataFrame:
    """Per batch, its rows on the Sundays when Dutch clocks change, and the hours that the KPIs lose there.

    Clocks skip 02:00-03:00 on the last Sunday of March and pass it twice on
    the last Sunday of October. A batch with rows inside the skipped hour isn't
    in local time; one with a period from 01:00 to 03:00 is. Keys repeated in
    the doubled hour of autumn keep at most one row in the hourly fact.
    """
    start, end, day = F.col("start_meetperiode"), F.col("eind_meetperiode"), F.col("meetdatum")
    changes = silver.where((F.weekday(day) == 6) & (F.dayofmonth(day) >= 25) & F.month(day).isin(3, 10))
    spring, second_hour = F.month(day) == 3, F.hour(start) == 2
    midnight = day.cast("timestamp_ntz")
    bridging = (start == midnight + F.expr("interval 1 hour")) & (end == midnight + F.expr("interval 3 hours"))
    keys = changes.groupBy("batch_id", F.when(~spring & second_hour, key_hash(NATURAL_KEY)).alias("_key")).agg(
        F.count_if(spring).alias("spring_rows"),
        F.count_if(~spring).alias("autumn_rows"),
        F.count_if(spring & second_hour).alias("skipped_hour_rows"),
        F.count_if(spring & bridging).alias("bridging_rows"),
    )
    totals = ["spring_rows", "autumn_rows", "skipped_hour_rows", "bridging_rows"]
    return keys.groupBy("batch_id").agg(
        *(F.sum(c).alias(c) for c in totals),
        F.count_if(F.col("_key").isNotNull() & (F.col("autumn_rows") > 1)).alias("repeated_keys"))


CLOCK_CHANGE_AUDIT_SQL = layer_sql(
    """, sundays AS (
  SELECT *, month(meetdatum) = 3 AS spring FROM silver
  WHERE month(meetdatum) IN (3, 10) AND isodow(meetdatum) = 7 AND month(meetdatum + 7) <> month(meetdatum)
), repeated AS (
  SELECT batch_id, count(*) AS n FROM (
    SELECT batch_id FROM sundays WHERE NOT spring AND hour(start_meetperiode) = 2
    GROUP BY batch_id, id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, rijstrook_rijbaan, voertuigcategorie
    HAVING count(*) > 1) GROUP BY batch_id)
SELECT s.batch_id, count(*) FILTER (WHERE spring) AS spring_rows, count(*) FILTER (WHERE NOT spring) AS autumn_rows,
       count(*) FILTER (WHERE spring AND hour(start_meetperiode) = 2) AS skipped_hour_rows,
       count(*) FILTER (WHERE spring AND start_meetperiode = meetdatum + INTERVAL 1 HOUR AND eind_meetperiode = meetdatum + INTERVAL 3 HOUR)
         AS bridging_rows,
       coalesce(any_value(r.n), 0) AS repeated_keys
FROM sundays s LEFT JOIN repeated r ON r.batch_id = s.batch_id GROUP BY s.batch_id"""
)

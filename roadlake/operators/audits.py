"""Audits of deliveries, versions and lineage: duplicates, corrections, late
rows, schema drift, orphans, cast failures, batch overlap and survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.contract import (
    DECIMAL_FIELDS,
    ERROR_CODE_FIELDS,
    NATURAL_KEY,
    SITE_FIELDS,
    STANDARD_FIELDS,
    TEST_EXPORT_NAME,
    TIMESTAMP_FIELDS,
)
from roadlake.functions.columns import key_hash, payload_field
from roadlake.operators.dedup import exclude_source_files, version_order
from roadlake.operators.sql import layer_sql
from roadlake.operators.staging import loaded_batches


def _is_test_export() -> Column:
    return F.coalesce(F.col("bron_bestandsnaam") == TEST_EXPORT_NAME, F.lit(False))


def duplicate_measurements(silver: DataFrame) -> DataFrame:
    """Natural keys delivered more than once, with their version, batch and value counts."""
    distinct = {"batches": "batch_id", "flow_values": "gem_intensiteit", "speed_values": "gem_snelheid"}
    # A key has a handful of versions, so its distinct values are gathered in the one aggregation.
    return (
        silver.groupBy(*NATURAL_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            *(F.size(F.collect_set(col)).cast("bigint").alias(name) for name, col in distinct.items()),
        )
        .where(F.col("versions") >= 2)
    )


def late_rows(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loaded batch with a requested period: rows starting before or after that period.

    Ledger times are UTC instants; in the UTC session they compare as UTC
    wall-clock times with the zone-less period starts.
    """
    periods = ledger.where(F.col("bron_periode_van").isNotNull() & F.col("bron_periode_tot").isNotNull()).select(
        "batch_id",
        F.col("bron_periode_van").cast("timestamp_ntz").alias("_van"),
        F.col("bron_periode_tot").cast("timestamp_ntz").alias("_tot"),
    )
    start = F.col("start_meetperiode")
    return (
        silver.join(periods, "batch_id")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(start < F.col("_van")).alias("before_period"),
            F.count_if(start >= F.col("_tot")).alias("after_period"),
            F.min(start).alias("earliest_start"),
        )
    )


def payload_schema_drift(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Standard fields missing from a batch's payloads, and extra keys present.

    Rows of one file share their header, so the key list is first reduced to
    its distinct values per batch; only those few lists are combined.
    """
    standard = F.array(*(F.lit(f) for f in STANDARD_FIELDS))
    headers = raw.groupBy("batch_id", F.map_keys("source_payload").alias("_keys")).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = headers.groupBy("batch_id").agg(
        F.sum("_n").alias("row_count"),
        F.array_distinct(F.flatten(F.collect_list("_keys"))).alias("_all"),
    )
    status = ledger.select("batch_id", "status")
    out = per_batch.join(status, "batch_id", "left")
    return out.select(
        "batch_id",
        "status",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.array_sort(F.array_except(standard, F.col("_all"))).alias("missing_fields"),
        F.array_sort(F.array_except(F.col("_all"), standard)).alias("extra_fields"),
    )


def request_completeness(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per export request, how many of the requested dates its own loaded batches delivered, and the missing span.

    A batch requests the dates that its source period touches; the end is exclusive.
    """
    requests = ledger.where(F.col("aanvraag_id").isNotNull())
    batches = requests.groupBy("aanvraag_id").agg(
        F.count("*").alias("batches"), F.count_if(F.col("status") == "loaded").alias("loaded_batches"))
    last = F.col("bron_periode_tot") - F.expr("interval 1 microsecond")
    requested = requests.where(F.col("bron_periode_van") < F.col("bron_periode_tot")).select(
        "aanvraag_id", F.explode(F.sequence(F.to_date("bron_periode_van"), F.to_date(last))).alias("meetdatum")).distinct()
    delivered = silver.select("batch_id", "meetdatum").distinct().join(requests.select("batch_id", "aanvraag_id"), "batch_id")
    delivered = delivered.select("aanvraag_id", "meetdatum", F.lit(True).alias("delivered")).distinct()
    missing = F.col("delivered").isNull()
    days = requested.join(delivered, ["aanvraag_id", "meetdatum"], "left").groupBy("aanvraag_id").agg(
        F.count("*").alias("requested_days"), F.count("delivered").alias("delivered_days"), F.count_if(missing).alias("missing_days"),
        F.min(F.when(missing, F.col("meetdatum"))).alias("first_missing"), F.max(F.when(missing, F.col("meetdatum"))).alias("last_missing"))
    return batches.join(days, "aanvraag_id", "left").fillna(0, ["requested_days", "delivered_days", "missing_days"])


def layer_reconciliation(
    silver: DataFrame, fact: DataFrame, totals: DataFrame, by_category: DataFrame, daily_quality: DataFrame
) -> DataFrame:
    """Per date, where graded rows go: test export, superseded, fact, and the periods that each daily table publishes."""
    total, category = F.col("is_totaalverkeer"), F.col("voertuigcategorie")
    counts = [
        silver.groupBy("meetdatum").agg(F.count("*").alias("silver_rows"), F.count_if(_is_test_export()).alias("test_rows")),
        fact.groupBy("meetdatum").agg(
            F.count("*").alias("fact_rows"), F.count_if(total).alias("total_rows"),
            F.count_if(~total & category.isNotNull()).alias("category_rows"), F.count_if(category.isNull()).alias("no_category_rows")),
        *(daily.groupBy("meetdatum").agg(F.sum("aantal_geleverde_tijdvakken").alias(name)) for name, daily in (
            ("published_total", totals), ("published_category", by_category), ("published_quality", daily_quality))),
    ]
    names = [c for part in counts for c in part.columns if c != "meetdatum"]
    rows = counts[0]
    for part in counts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("meetdatum").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names)).where("silver_rows > 0")
    superseded = (F.col("silver_rows") - F.col("test_rows") - F.col("fact_rows")).alias("superseded_rows")
    return sums.select("meetdatum", "silver_rows", "test_rows", superseded, *names[2:])


def raw_counts(raw: DataFrame) -> DataFrame:
    """Raw row count and highest row number per batch."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max("source_row_number").alias("max_row"),
    )


def orphan_raw_rows(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw batches unknown to the ledger, and ledger batches whose counters disagree with their rows."""
    counts = raw_counts(raw).select("batch_id", "raw_rows")
    led = ledger.select("batch_id", "status", "aantal_records_geladen", F.lit(True).alias("in_ledger"))
    both = counts.join(led, "batch_id", "full_outer").select(
        "batch_id",
        F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
        "status",
        "aantal_records_geladen",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
    )
    bad = (
        ~F.col("in_ledger")
        | (F.col("aantal_records_geladen").isNotNull() & (F.col("aantal_records_geladen") != F.col("raw_rows")))
        | ((F.col("status") == "loaded") & (F.col("raw_rows") == 0))
    )
    return both.where(F.coalesce(bad, F.lit(False)))


# Accepted text of each typed field: periods with an optional fraction and
# space or 'T' separator; plain decimals with at most six decimals; whole
# numbers for error codes.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,6})?|\.[0-9]{1,6})\z"
WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def _cast_fails(field: str, value: Column) -> Column:
    if field in TIMESTAMP_FIELDS:
        ok = value.rlike(TIMESTAMP_TEXT) & value.try_cast("timestamp_ntz").isNotNull()
    elif field in DECIMAL_FIELDS:
        ok = value.rlike(DECIMAL_TEXT) & value.try_cast("decimal(18,6)").isNotNull()
    else:
        ok = value.rlike(WHOLE_TEXT) & value.try_cast("smallint").isNotNull()
    return value.isNotNull() & ~ok


def payload_fails_cast(payload: Column) -> Column:
    """Whether any field of a payload has a value that the strict typed cast would reject."""
    fields = TIMESTAMP_FIELDS + DECIMAL_FIELDS + ERROR_CODE_FIELDS
    return F.greatest(*(F.coalesce(_cast_fails(f, payload_field(payload, f)), F.lit(False)) for f in fields))


def cast_violations(raw: DataFrame) -> DataFrame:
    """Every raw field value, of any batch, that the strict typed cast would reject.

    Each field is tested once per row; rows without a failure produce nothing.
    """
    fields = TIMESTAMP_FIELDS + DECIMAL_FIELDS + ERROR_CODE_FIELDS
    cleaned = raw.select("batch_id", "source_row_number", *(payload_field("source_payload", f).alias(f) for f in fields))
    failures = F.filter(
        F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), _cast_fails(f, F.col(f)).alias("bad")) for f in fields)),
        lambda s: s["bad"],
    )
    return (
        cleaned.select("batch_id", "source_row_number", failures.alias("_failures"))
        .where(F.size("_failures") > 0)
        .select("batch_id", "source_row_number", F.explode("_failures").alias("f"))
        .select("batch_id", "source_row_number", "f.field", "f.value")
    )


def version_changes(silver: DataFrame) -> DataFrame:
    """For each measurement with several versions: the current and previous
    version and the change between them.

    One window per key gives the rank, the next older version and the number
    of versions, so silver is shuffled once.
    """
    older = F.struct("batch_id", "bronze_record_id", "gem_intensiteit", "gem_snelheid", "kwaliteitsstatus")
    key = Window.partitionBy("_k")
    ordered = key.orderBy(*version_order())
    rows = exclude_source_files(silver).withColumn("_k", key_hash(NATURAL_KEY)).select(
        "*",
        F.row_number().over(ordered).alias("_rank"),
        F.lead(older).over(ordered).alias("_prev"),
        F.count(F.lit(1)).over(key).alias("versions"),
    )
    out = rows.where((F.col("_rank") == 1) & (F.col("versions") >= 2)).select(
        *NATURAL_KEY,
        "batch_id",
        "bronze_record_id",
        F.col("_prev.batch_id").alias("prev_batch_id"),
        F.col("_prev.bronze_record_id").alias("prev_bronze_record_id"),
        F.col("gem_intensiteit").alias("_f1"),
        F.col("gem_snelheid").alias("_s1"),
        F.col("kwaliteitsstatus").alias("_q1"),
        F.col("_prev.gem_intensiteit").alias("_f2"),
        F.col("_prev.gem_snelheid").alias("_s2"),
        F.col("_prev.kwaliteitsstatus").alias("_q2"),
        "versions",
    )
    return out.select(
        *NATURAL_KEY,
        "batch_id",
        "bronze_record_id",
        "prev_batch_id",
        "prev_bronze_record_id",
        (F.col("_f1") - F.col("_f2")).cast("decimal(19,6)").alias("flow_change"),
        (F.col("_s1") - F.col("_s2")).cast("decimal(19,6)").alias("speed_change"),
        (~F.col("_q1").eqNullSafe(F.col("_q2"))).alias("status_changed"),
        "versions",
    )


def test_export_diff(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Test-export rows next to the current fact row of the same measurement."""
    test = silver.where(_is_test_export()).withColumn("_k", key_hash(NATURAL_KEY))
    cur = fact.select(
        F.col("gold_record_id").alias("_k"),
        F.col("bronze_record_id").alias("fact_bronze_record_id"),
        F.col("gem_intensiteit").alias("_f"),
        F.col("gem_snelheid").alias("_s"),
        F.col("kwaliteitsstatus").alias("_q"),
    )
    out = test.join(cur, "_k")
    return out.select(
        "bronze_record_id",
        "fact_bronze_record_id",
        (F.col("gem_intensiteit") - F.col("_f")).cast("decimal(19,6)").alias("flow_diff"),
        (F.col("gem_snelheid") - F.col("_s")).cast("decimal(19,6)").alias("speed_diff"),
        F.col("kwaliteitsstatus").eqNullSafe(F.col("_q")).alias("same_status"),
    )


def batch_overlap(silver: DataFrame) -> DataFrame:
    """Pairs of batches that deliver the same measurements, with the number of shared keys.

    Keys are first reduced to the sorted set of batches holding them, and
    keys with the same set are counted together. Pairs are formed once per
    distinct batch set, weighted by its key count, so the pair expansion
    depends on how batches overlap, never on how many keys they share.
    """
    keyed = exclude_source_files(silver).select(key_hash(NATURAL_KEY).alias("_k"), "batch_id").distinct()
    sets = keyed.groupBy("_k").agg(F.array_sort(F.collect_set("batch_id")).alias("_set")).where(F.size("_set") >= 2)
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_keys"))
    n = F.size("_set")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(F.element_at("_set", i + 1).alias("batch_a"), F.element_at("_set", j + 1).alias("batch_b")),
            ),
        )
    )
    exploded = weighted.select(F.explode(pairs).alias("p"), "_keys")
    return exploded.groupBy("p.batch_a", "p.batch_b").agg(F.sum("_keys").cast("bigint").alias("shared_keys"))


def batch_survival(silver: DataFrame, fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per loaded batch: its graded rows and how many of them are current in the fact.

    A fact row carries its batch id, so current rows are a count of the fact
    per batch; no join of rows is needed.
    """
    rows = silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    current = fact.groupBy("batch_id").agg(F.count(F.lit(1)).alias("current_rows"))
    led = ledger.where(F.col("status") == "loaded").select("batch_id", "bron_bestandsnaam", "ingestietijdstip")
    out = rows.join(led, "batch_id").join(current, "batch_id", "left")
    return out.select(
        "batch_id",
        "bron_bestandsnaam",
        "ingestietijdstip",
        "row_count",
        F.coalesce(F.col("current_rows"), F.lit(0)).alias("current_rows"),
        (F.col("row_count") - F.coalesce(F.col("current_rows"), F.lit(0))).alias("superseded_rows"),
    )


def site_registry(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Latest descriptive attributes of each site, from rows of wide exports of loaded batches."""
    wide = raw.where(F.array_contains(F.map_keys("source_payload"), "naam_meetlocatie")).join(
        loaded_batches(ledger).select("batch_id", "batch_ingestietijdstip"), "batch_id"
    )
    cols = {f: payload_field("source_payload", f) for f in ("id_meetlocatie",) + SITE_FIELDS}
    rows = wide.select("batch_id", "source_row_number", "batch_ingestietijdstip", *(c.alias(k) for k, c in cols.items())).where(
        F.col("id_meetlocatie").isNotNull()
    )
    ranked = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("id_meetlocatie").orderBy(*version_order()))
    ).where(F.col("_rank") == 1)
    return ranked.select(
        "id_meetlocatie",
        "naam_meetlocatie",
        "voorganger",
        "opvolger",
        F.col("start_locatie_latitude").try_cast("double").alias("start_locatie_latitude"),
        F.col("start_locatie_longitude").try_cast("double").alias("start_locatie_longitude"),
        "batch_id",
    )


def ingestion_audit(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """All batches newest first, ledger counters next to the actual raw row count."""
    counts = raw_counts(raw).select("batch_id", "raw_rows")
    out = ledger.join(counts, "batch_id", "left").select(
        "batch_id",
        "bron_object_key",
        "bron_checksum_sha256",
        "ingestietijdstip",
        "status",
        "aantal_records_gelezen",
        "aantal_records_geladen",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
    )
    return out.orderBy(F.col("ingestietijdstip").desc())



DUPLICATE_MEASUREMENTS_SQL = layer_sql(
    """SELECT id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, rijstrook_rijbaan, voertuigcategorie,
         count(*) AS versions, count(DISTINCT batch_id) AS batches,
         count(DISTINCT gem_intensiteit) AS flow_values, count(DISTINCT gem_snelheid) AS speed_values
       FROM silver GROUP BY ALL HAVING count(*) >= 2"""
)

LATE_ROWS_SQL = layer_sql(
    """SELECT s.batch_id, count(*) AS row_count,
         count(*) FILTER (WHERE s.start_meetperiode < cast(b.bron_periode_van AS TIMESTAMP)) AS before_period,
         count(*) FILTER (WHERE s.start_meetperiode >= cast(b.bron_periode_tot AS TIMESTAMP)) AS after_period,
         min(s.start_meetperiode) AS earliest_start
       FROM silver s JOIN ingest_batches b ON s.batch_id = b.batch_id
       WHERE b.bron_periode_van IS NOT NULL AND b.bron_periode_tot IS NOT NULL
       GROUP BY s.batch_id"""
)

ORPHAN_RAW_ROWS_SQL = """
WITH counts AS (SELECT batch_id, count(*) AS raw_rows FROM raw_records GROUP BY batch_id),
both_sides AS (
  SELECT coalesce(c.batch_id, b.batch_id) AS batch_id, b.batch_id IS NOT NULL AS in_ledger, b.status,
         b.aantal_records_geladen, coalesce(c.raw_rows, 0) AS raw_rows
  FROM counts c FULL OUTER JOIN ingest_batches b ON c.batch_id = b.batch_id
)
SELECT * FROM both_sides
WHERE NOT in_ledger OR (aantal_records_geladen IS NOT NULL AND aantal_records_geladen <> raw_rows)
   OR (status = 'loaded' AND raw_rows = 0)
"""

INGESTION_AUDIT_SQL = """
SELECT b.batch_id, b.bron_object_key, b.bron_checksum_sha256, b.ingestietijdstip, b.status,
       b.aantal_records_gelezen, b.aantal_records_geladen, coalesce(c.n, 0) AS raw_rows
FROM ingest_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM raw_records GROUP BY batch_id) c ON b.batch_id = c.batch_id
ORDER BY b.ingestietijdstip DESC
"""

BATCH_SURVIVAL_SQL = layer_sql(
    """, rows_per AS (SELECT batch_id, count(*) AS row_count FROM silver GROUP BY batch_id),
       cur AS (SELECT batch_id, count(*) AS current_rows FROM fact_flags GROUP BY batch_id)
       SELECT r.batch_id, b.bron_bestandsnaam, b.ingestietijdstip, r.row_count,
         coalesce(c.current_rows, 0) AS current_rows, r.row_count - coalesce(c.current_rows, 0) AS superseded_rows
       FROM rows_per r JOIN ingest_batches b ON r.batch_id = b.batch_id AND b.status = 'loaded'
       LEFT JOIN cur c ON r.batch_id = c.batch_id"""
)

TEST_EXPORT_DIFF_SQL = layer_sql(
    """SELECT t.bronze_record_id, f.bronze_record_id AS fact_bronze_record_id,
         cast(t.gem_intensiteit - f.gem_intensiteit AS DECIMAL(19,6)) AS flow_diff,
         cast(t.gem_snelheid - f.gem_snelheid AS DECIMAL(19,6)) AS speed_diff,
         t.kwaliteitsstatus IS NOT DISTINCT FROM f.kwaliteitsstatus AS same_status
       FROM silver t JOIN fact_flags f
         ON t.id_meetlocatie IS NOT DISTINCT FROM f.id_meetlocatie AND t.ndw_index IS NOT DISTINCT FROM f.ndw_index
        AND t.start_meetperiode IS NOT DISTINCT FROM f.start_meetperiode AND t.eind_meetperiode IS NOT DISTINCT FROM f.eind_meetperiode
        AND t.rijstrook_rijbaan IS NOT DISTINCT FROM f.rijstrook_rijbaan AND t.voertuigcategorie IS NOT DISTINCT FROM f.voertuigcategorie
       WHERE t.bron_bestandsnaam = 'ndw_intensiteit_snelheid_test.csv'"""
)

VERSION_CHANGES_SQL = layer_sql(
    """, cnt AS (
         SELECT id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, rijstrook_rijbaan, voertuigcategorie,
                count(*) AS versions
         FROM ranked GROUP BY ALL HAVING count(*) >= 2
       ), cur AS (SELECT * FROM ranked WHERE version_rank = 1), prv AS (SELECT * FROM ranked WHERE version_rank = 2)
       SELECT c.id_meetlocatie, c.ndw_index, c.start_meetperiode, c.eind_meetperiode, c.rijstrook_rijbaan, c.voertuigcategorie,
         c.batch_id, c.bronze_record_id, p.batch_id AS prev_batch_id, p.bronze_record_id AS prev_bronze_record_id,
         cast(c.gem_intensiteit - p.gem_intensiteit AS DECIMAL(19,6)) AS flow_change,
         cast(c.gem_snelheid - p.gem_snelheid AS DECIMAL(19,6)) AS speed_change,
         c.kwaliteitsstatus IS DISTINCT FROM p.kwaliteitsstatus AS status_changed, n.versions
       FROM cur c
       JOIN prv p ON c.id_meetlocatie IS NOT DISTINCT FROM p.id_meetlocatie AND c.ndw_index IS NOT DISTINCT FROM p.ndw_index
        AND c.start_meetperiode IS NOT DISTINCT FROM p.start_meetperiode AND c.eind_meetperiode IS NOT DISTINCT FROM p.eind_meetperiode
        AND c.rijstrook_rijbaan IS NOT DISTINCT FROM p.rijstrook_rijbaan AND c.voertuigcategorie IS NOT DISTINCT FROM p.voertuigcategorie
       JOIN cnt n ON c.id_meetlocatie IS NOT DISTINCT FROM n.id_meetlocatie AND c.ndw_index IS NOT DISTINCT FROM n.ndw_index
        AND c.start_meetperiode IS NOT DISTINCT FROM n.start_meetperiode AND c.eind_meetperiode IS NOT DISTINCT FROM n.eind_meetperiode
        AND c.rijstrook_rijbaan IS NOT DISTINCT FROM n.rijstrook_rijbaan AND c.voertuigcategorie IS NOT DISTINCT FROM n.voertuigcategorie"""
)

BATCH_OVERLAP_SQL = layer_sql(
    """, keyed AS (
         SELECT DISTINCT batch_id, to_json([id_meetlocatie, ndw_index, cast(start_meetperiode AS VARCHAR),
                cast(eind_meetperiode AS VARCHAR), rijstrook_rijbaan, voertuigcategorie]) AS k
         FROM silver WHERE bron_bestandsnaam IS DISTINCT FROM 'ndw_intensiteit_snelheid_test.csv'
       )
       SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, count(*) AS shared_keys
       FROM keyed a JOIN keyed b ON a.k = b.k AND a.batch_id COLLATE "C" < b.batch_id COLLATE "C"
       GROUP BY ALL"""
)

PAYLOAD_SCHEMA_DRIFT_SQL = """
WITH keys AS (SELECT batch_id, count(*) AS row_count, list_distinct(flatten(list(map_keys(source_payload)))) AS all_keys
              FROM raw_records GROUP BY batch_id),
std AS (SELECT ['id_meetlocatie', 'ndw_index', 'start_meetperiode', 'eind_meetperiode', 'rijstrook_rijbaan',
                'voertuigcategorie', 'gem_intensiteit', 'gem_snelheid', 'gewogen_gem_snelheid', 'waarnemingen_intensiteit',
                'waarnemingen_snelheid', 'gebruikte_minuten_intensiteit', 'gebruikte_minuten_snelheid',
                'data_error_intensiteit', 'data_error_snelheid', 'technical_exclusion',
                'traffic_flow_deviation_exclusions'] AS fields)
SELECT k.batch_id, b.status, k.row_count,
       list_sort(list_filter(std.fields, lambda f: NOT list_contains(k.all_keys, f))) AS missing_fields,
       list_sort(list_filter(k.all_keys, lambda f: NOT list_contains(std.fields, f))) AS extra_fields
FROM keys k CROSS JOIN std LEFT JOIN ingest_batches b ON k.batch_id = b.batch_id
"""

SITE_REGISTRY_SQL = """
WITH wide AS (
  SELECT r.batch_id, r.source_row_number, b.ingestietijdstip,
         nullif(trim(r.source_payload['id_meetlocatie'], ' '), '') AS id_meetlocatie,
         nullif(trim(r.source_payload['naam_meetlocatie'], ' '), '') AS naam_meetlocatie,
         nullif(trim(r.source_payload['voorganger'], ' '), '') AS voorganger,
         nullif(trim(r.source_payload['opvolger'], ' '), '') AS opvolger,
         TRY_CAST(nullif(trim(r.source_payload['start_locatie_latitude'], ' '), '') AS DOUBLE) AS start_locatie_latitude,
         TRY_CAST(nullif(trim(r.source_payload['start_locatie_longitude'], ' '), '') AS DOUBLE) AS start_locatie_longitude
  FROM raw_records r JOIN ingest_batches b ON r.batch_id = b.batch_id AND b.status = 'loaded'
  WHERE list_contains(map_keys(r.source_payload), 'naam_meetlocatie')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_meetlocatie ORDER BY ingestietijdstip DESC, source_row_number DESC, batch_id DESC) AS n
  FROM wide WHERE id_meetlocatie IS NOT NULL
)
SELECT id_meetlocatie, naam_meetlocatie, voorganger, opvolger, start_locatie_latitude, start_locatie_longitude, batch_id
FROM ranked WHERE n = 1
"""

REQUEST_COMPLETENESS_SQL = layer_sql(
    """, requested AS (
  SELECT DISTINCT aanvraag_id, cast(unnest(range(date_trunc('day', bron_periode_van::TIMESTAMP), bron_periode_tot::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS d
  FROM ingest_batches WHERE bron_periode_van < bron_periode_tot
), delivered AS (
  SELECT DISTINCT b.aanvraag_id, s.meetdatum AS d FROM silver s JOIN ingest_batches b USING (batch_id)
), days AS (
  SELECT r.aanvraag_id, r.d, e.d IS NULL AS missing FROM requested r LEFT JOIN delivered e ON r.aanvraag_id = e.aanvraag_id AND r.d = e.d
)
SELECT b.aanvraag_id, any_value(b.n) AS batches, any_value(b.l) AS loaded_batches, count(d.d) AS requested_days,
       count(*) FILTER (WHERE NOT d.missing) AS delivered_days, count(*) FILTER (WHERE d.missing) AS missing_days,
       min(d.d) FILTER (WHERE d.missing) AS first_missing, max(d.d) FILTER (WHERE d.missing) AS last_missing
FROM (SELECT aanvraag_id, count(*) AS n, count(*) FILTER (WHERE status = 'loaded') AS l FROM ingest_batches
      WHERE aanvraag_id IS NOT NULL GROUP BY aanvraag_id) b
LEFT JOIN days d ON b.aanvraag_id = d.aanvraag_id GROUP BY b.aanvraag_id"""
)

LAYER_RECONCILIATION_SQL = layer_sql(
    """SELECT s.meetdatum, count(*) AS silver_rows,
  count(*) FILTER (WHERE s.bron_bestandsnaam = 'ndw_intensiteit_snelheid_test.csv') AS test_rows,
  count(*) FILTER (WHERE s.bron_bestandsnaam IS DISTINCT FROM 'ndw_intensiteit_snelheid_test.csv' AND f.bronze_record_id IS NULL) AS superseded_rows,
  count(f.bronze_record_id) AS fact_rows, count(*) FILTER (WHERE f.is_totaalverkeer) AS total_rows,
  count(*) FILTER (WHERE NOT f.is_totaalverkeer AND f.voertuigcategorie IS NOT NULL) AS category_rows,
  count(*) FILTER (WHERE f.bronze_record_id IS NOT NULL AND f.voertuigcategorie IS NULL) AS no_category_rows,
  coalesce((SELECT cast(sum(aantal_geleverde_tijdvakken) AS BIGINT) FROM daily_totals d WHERE d.meetdatum IS NOT DISTINCT FROM s.meetdatum), 0) AS published_total,
  coalesce((SELECT cast(sum(aantal_geleverde_tijdvakken) AS BIGINT) FROM daily_by_category d WHERE d.meetdatum IS NOT DISTINCT FROM s.meetdatum), 0) AS published_category,
  coalesce((SELECT cast(sum(aantal_geleverde_tijdvakken) AS BIGINT) FROM daily_quality d WHERE d.meetdatum IS NOT DISTINCT FROM s.meetdatum), 0) AS published_quality
FROM silver s LEFT JOIN fact f USING (bronze_record_id) GROUP BY s.meetdatum"""
)

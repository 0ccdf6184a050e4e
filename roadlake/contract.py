"""The data contract of the traffic tables: names, types and fixed values.

Column names and status values are kept in Dutch because they are the
contract shared with the producers of the CSV exports and the dashboards.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 standard fields of a measurement export, in export order.
STANDARD_FIELDS = (
    "id_meetlocatie",
    "ndw_index",
    "start_meetperiode",
    "eind_meetperiode",
    "rijstrook_rijbaan",
    "voertuigcategorie",
    "gem_intensiteit",
    "gem_snelheid",
    "gewogen_gem_snelheid",
    "waarnemingen_intensiteit",
    "waarnemingen_snelheid",
    "gebruikte_minuten_intensiteit",
    "gebruikte_minuten_snelheid",
    "data_error_intensiteit",
    "data_error_snelheid",
    "technical_exclusion",
    "traffic_flow_deviation_exclusions",
)

# Typed groups of the standard fields.
TIMESTAMP_FIELDS = ("start_meetperiode", "eind_meetperiode")
MEAN_FIELDS = ("gem_intensiteit", "gem_snelheid", "gewogen_gem_snelheid")
COUNT_FIELDS = (
    "waarnemingen_intensiteit",
    "waarnemingen_snelheid",
    "gebruikte_minuten_intensiteit",
    "gebruikte_minuten_snelheid",
)
DECIMAL_FIELDS = COUNT_FIELDS + MEAN_FIELDS
ERROR_CODE_FIELDS = ("data_error_intensiteit", "data_error_snelheid")

# Fields of the wide export that describe a site rather than a measurement.
SITE_FIELDS = (
    "naam_meetlocatie",
    "voorganger",
    "opvolger",
    "start_locatie_latitude",
    "start_locatie_longitude",
)

MEASURE_DECIMAL = T.DecimalType(18, 6)

# A measurement is identified by site, index, period, lane and vehicle category.
NATURAL_KEY = (
    "id_meetlocatie",
    "ndw_index",
    "start_meetperiode",
    "eind_meetperiode",
    "rijstrook_rijbaan",
    "voertuigcategorie",
)

# Vehicle category that carries total traffic.
TOTAL_CATEGORY = "anyVehicle"

# Base name of the test export, which never reaches the gold layer.
TEST_EXPORT_NAME = "ndw_intensiteit_snelheid_test.csv"

# Tokens of technical_exclusion: flow, speed, category.
EXCLUSION_TOKENS = {"intensiteit": "i", "snelheid": "v", "categorie": "cat"}

# Ledger status values, in lifecycle order.
BATCH_STATUSES = ("registered", "loading", "loaded", "failed")

# Quality status values; the first matching rule wins, in this order.
QUALITY_STATUSES = (
    "technisch_uitgesloten",
    "datafout",
    "geen_meting",
    "gedeeltelijke_meting",
    "bruikbaar",
)

# Defaults of a registered delivery.
DEFAULT_EXPORT_NAME = "intensiteit-snelheid-export"
DEFAULT_AGGREGATION_PERIOD = "uur"
DEFAULT_AGGREGATION_VARIANT = "ongewogen"

# Error text of a failed batch is kept to this many characters.
ERROR_TEXT_LIMIT = 10_000

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("aanvraag_id", T.StringType()),
        T.StructField("exportnaam", T.StringType()),
        T.StructField("bron_object_key", T.StringType()),
        T.StructField("bron_bestandsnaam", T.StringType()),
        T.StructField("bron_checksum_sha256", T.StringType()),
        T.StructField("bron_periode_van", T.TimestampType()),
        T.StructField("bron_periode_tot", T.TimestampType()),
        T.StructField("aggregatieperiode", T.StringType()),
        T.StructField("aggregatievariant", T.StringType()),
        T.StructField("meetcompleetheid_meegenomen", T.BooleanType()),
        T.StructField("ingestietijdstip", T.TimestampType()),
        T.StructField("aantal_records_gelezen", T.LongType()),
        T.StructField("aantal_records_geladen", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("foutmelding", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_row_number", T.LongType()),
        T.StructField("source_payload", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

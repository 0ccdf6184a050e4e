"""Staging: raw rows of loaded batches as a typed relation with lineage.

Each raw row carries its CSV record as a map from header name to text. The
staging view joins the rows to the ledger (only batches marked ``loaded``
pass), extracts and cleans the standard fields, casts them strictly, and adds
the lineage key, the cleaned means and the technical-exclusion flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.contract import (
    DECIMAL_FIELDS,
    ERROR_CODE_FIELDS,
    EXCLUSION_TOKENS,
    MEAN_FIELDS,
    STANDARD_FIELDS,
    TIMESTAMP_FIELDS,
)
from roadlake.functions.columns import has_token, lineage_key, non_negative, payload_field
from roadlake.operators.sql import layer_sql

LINEAGE_COLUMNS = (
    "bron_object_key",
    "bron_bestandsnaam",
    "bron_checksum_sha256",
    "batch_ingestietijdstip",
)

STAGING_COLUMNS = (
    "bronze_record_id",
    "batch_id",
    "source_row_number",
    "bron_object_key",
    "bron_bestandsnaam",
    "bron_checksum_sha256",
    "batch_ingestietijdstip",
    "ingested_at",
    "id_meetlocatie",
    "ndw_index",
    "start_meetperiode",
    "eind_meetperiode",
    "waarnemingen_intensiteit",
    "waarnemingen_snelheid",
    "gebruikte_minuten_intensiteit",
    "gebruikte_minuten_snelheid",
    "data_error_snelheid",
    "data_error_intensiteit",
    "gem_intensiteit_raw",
    "gem_snelheid_raw",
    "gewogen_gem_snelheid_raw",
    "rijstrook_rijbaan",
    "voertuigcategorie",
    "technical_exclusion",
    "traffic_flow_deviation_exclusions",
    "gem_intensiteit",
    "gem_snelheid",
    "gewogen_gem_snelheid",
    "intensiteit_technisch_uitgesloten",
    "snelheid_technisch_uitgesloten",
    "categorie_technisch_uitgesloten",
)


def loaded_batches(ledger: DataFrame) -> DataFrame:
    """Lineage columns of the batches whose status is ``loaded``."""
    return ledger.where(F.col("status") == "loaded").select(
        "batch_id",
        "bron_object_key",
        "bron_bestandsnaam",
        "bron_checksum_sha256",
        F.col("ingestietijdstip").alias("batch_ingestietijdstip"),
    )


def loaded_batch_join(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows of loaded batches with four lineage columns from the ledger.

    The ledger holds one row per delivered file, orders of magnitude fewer
    rows than the raw table, so the planner broadcasts it once its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    return raw.join(loaded_batches(ledger), "batch_id", "inner")


def payload_extract(df: DataFrame, fields: Sequence[str] = STANDARD_FIELDS, payload: str = "source_payload") -> DataFrame:
    """One cleaned text column per payload key: spaces trimmed, empty text NULL, absent key NULL."""
    return df.withColumns({f: payload_field(payload, f) for f in fields})


def typed_cast(df: DataFrame) -> DataFrame:
    """Strict casts: periods to timestamp without zone, measures to decimal(18,6),
    error codes to smallint. Under ANSI mode one value that does not cast fails
    the job; :func:`roadlake.operators.audits.cast_violations` lists them first."""
    casts = {f: F.col(f).cast("timestamp_ntz") for f in TIMESTAMP_FIELDS}
    casts.update({f: F.col(f).cast("decimal(18,6)") for f in DECIMAL_FIELDS})
    casts.update({f: F.col(f).cast("smallint") for f in ERROR_CODE_FIELDS})
    return df.withColumns(casts)


def sentinel_to_null(df: DataFrame, cols: Sequence[str] = MEAN_FIELDS) -> DataFrame:
    """Keep each mean in ``<mean>_raw`` and NULL negative values in the mean itself."""
    df = df.withColumns({f"{c}_raw": F.col(c) for c in cols})
    return df.withColumns({c: non_negative(f"{c}_raw") for c in cols})


def exclusion_flags(df: DataFrame, list_col: str = "technical_exclusion") -> DataFrame:
    """Never-null flags for the flow, speed and category tokens of the exclusion list."""
    return df.withColumns(
        {f"{name}_technisch_uitgesloten": has_token(list_col, tok) for name, tok in EXCLUSION_TOKENS.items()}
    )


def staging_rows(raw: DataFrame, ledger: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Typed rows of loaded batches, raw copies still included. ``extra_fields`` of the payload follow as text."""
    return _derived(_typed(loaded_batch_join(raw, ledger), extra_fields), extra_fields)


def _typed(raw: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    return typed_cast(payload_extract(raw, (*STANDARD_FIELDS, *extra_fields)).drop("source_payload"))


def _derived(typed: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    staged = typed.withColumn("bronze_record_id", lineage_key("batch_id", "source_row_number"))
    return exclusion_flags(sentinel_to_null(staged)).select(*STAGING_COLUMNS, *extra_fields)


def typed_rows(raw: DataFrame, ledger: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """What the raw rows of loaded batches hold themselves, typed: rows to shuffle before :func:`described_rows`."""
    loaded = raw.join(loaded_batches(ledger).select("batch_id"), "batch_id", "left_semi")
    return _typed(loaded, extra_fields)


def described_rows(typed: DataFrame, ledger: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """:func:`typed_rows` with all that follows from them and the ledger, in the shape of :func:`staging_rows`."""
    return _derived(typed.join(loaded_batches(ledger).distinct(), "batch_id"), extra_fields)


def staging_view(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """The 31-column typed relation of raw rows of loaded batches.

    Raw rows equal in (batch_id, source_row_number) are copies of one record
    written twice; they are collapsed after the projection, while rows are
    narrow and flat, so the deduplication is a hash aggregation.
    """
    return staging_rows(raw, ledger).distinct()


STAGING_VIEW_SQL = layer_sql("SELECT * FROM staged")

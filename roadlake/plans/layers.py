"""Build, write, check and reuse the layers of one set of inputs.

Every relation is written as Parquet under a root folder and read back from
there, which cuts the lineage (an executor lost later recomputes from files,
not from the raw rows) and lets later queries reuse a published relation
instead of rebuilding it. Layouts:

- silver: rows hash-partitioned on the batch and a bucket of row numbers, so a
  large batch is split over many tasks. The exchange clusters raw copies for
  their deduplication, and carries only what the raw rows hold themselves;
  lineage, keys and grades are added behind it.
- fact: partitioned by ``meetdatum``. One exchange on the date serves the
  ranking of versions and the write; a date with very many rows is split over
  several tasks.
- daily tables: one row per series and day, far smaller than the fact, so
  they are partitioned by month (``meetjaar``, ``meetmaand``) to keep files
  large; an incremental run rewrites the touched months.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.operators import checks as chk
from roadlake.operators import dedup, kpis, quality, staging
from roadlake.plans import store
from roadlake.session import checkpoint_root, prepare
from roadlake.sources.tables import LEDGER_TABLE, RAW_TABLE, Inputs, read_inputs, table_path

# Bump when a layout or rule changes so stale published layers are not reused.
LAYOUT_VERSION = "3"

PARTITIONING = {
    "silver_measurements": (),
    "hourly_fact": ("meetdatum",),
    "daily_totals": ("meetjaar", "meetmaand"),
    "daily_by_category": ("meetjaar", "meetmaand"),
    "daily_quality": (),
    "site_profile": (),
    "status_profile": (),
}

LAYER = {
    "silver_measurements": "silver",
    "site_profile": "silver",
    "status_profile": "silver",
    "hourly_fact": "gold",
    "daily_totals": "gold",
    "daily_by_category": "gold",
    "daily_quality": "gold",
}

# Dependency order of the built relations and their inputs.
UPSTREAM = {
    "silver_measurements": ("ingest_batches", "raw_records"),
    "site_profile": ("silver_measurements",),
    "status_profile": ("silver_measurements",),
    "hourly_fact": ("silver_measurements",),
    "daily_totals": ("hourly_fact",),
    "daily_by_category": ("hourly_fact",),
    "daily_quality": ("hourly_fact",),
}
BUILD_ORDER = tuple(UPSTREAM)


# Rows of one batch per task at most: a batch is cut into buckets of
# consecutive row numbers, so a batch of any size is spread over many tasks.
ROWS_PER_BUCKET = 2_000_000


def graded_rows(raw: DataFrame, ledger: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Graded rows of the loaded batches without raw copies, clustered on (batch, row-number bucket).

    Copies share batch and row number, hence bucket, so the hash exchange on
    (batch_id, bucket) already satisfies the clustering the deduplication
    needs: one shuffle and no sampling pass. A batch holding a third of all
    rows still splits into ``rows / ROWS_PER_BUCKET`` tasks.
    """
    bucket = F.floor(F.col("source_row_number") / ROWS_PER_BUCKET)
    typed = staging.typed_rows(raw, ledger, extra_fields).withColumn("_bucket", bucket)
    rows = typed.repartition("batch_id", "_bucket").distinct().drop("_bucket")
    return quality.silver_measurements(staging.described_rows(rows, ledger, extra_fields), extra_fields)


def month_write_layout(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "meetjaar", "meetmaand")


class Layers:
    """The layers of one ledger and raw table, persisted below ``root``."""

    def __init__(self, spark: SparkSession, inputs: Inputs, root: str, reuse: bool = True):
        self.spark = prepare(spark)
        self.inputs = inputs
        self.root = root.rstrip("/")
        self.reuse = reuse
        self._frames: dict[str, DataFrame] = {}
        self._schemas: dict[str, T.StructType] = {}

    # -- locations -----------------------------------------------------------
    def path(self, relation: str) -> str:
        return f"{self.root}/{LAYER.get(relation, 'meta')}/{relation}"

    def check_path(self, relation: str) -> str:
        return f"{self.root}/check_results/{relation}"

    # -- builders --------------------------------------------------------------
    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "silver_measurements": lambda: graded_rows(self.inputs.raw, self.inputs.ledger),
            "site_profile": lambda: quality.site_profile(self.silver()),
            "status_profile": lambda: quality.status_profile(self.silver()),
            "hourly_fact": lambda: dedup.hourly_fact_by_date(self.silver()),
            "daily_totals": lambda: month_write_layout(kpis.daily_totals(self.fact())),
            "daily_by_category": lambda: month_write_layout(kpis.daily_by_category(self.fact())),
            "daily_quality": lambda: kpis.daily_quality(self.fact()),
        }

    def plan(self, relation: str) -> DataFrame:
        """The unwritten plan of a relation over the current upstream layers."""
        return self._builders()[relation]()

    def table(self, relation: str) -> DataFrame:
        """The relation read from its published folder, building it first if needed."""
        if relation in self._frames:
            return self._frames[relation]
        path = self.path(relation)
        if not (self.reuse and store.is_published(self.spark, path)):
            df = self.plan(relation)
            store.write_table(df, path, PARTITIONING[relation])
            self._schemas[relation] = df.schema
        schema = self.plan_schema(relation)
        out = store.read_table(self.spark, path, schema)
        self._frames[relation] = out
        return out

    def plan_schema(self, relation: str) -> T.StructType:
        if relation not in self._schemas:
            self._schemas[relation] = self.plan(relation).schema
        return self._schemas[relation]

    def checks(self, relation: str, store_results: bool = True) -> DataFrame:
        """Run the relation's tests on its written table; results are stored next to it."""
        if relation == "ingest_batches":
            df = self.inputs.ledger
        elif relation == "raw_records":
            df = self.inputs.raw
        else:
            df = self.table(relation)
        results = chk.run_checks(relation, df, parents={"ingest_batches": self.inputs.ledger})
        if not store_results:
            return results
        path = self.check_path(relation)
        store.write_table(results.coalesce(1), path)
        return store.read_table(self.spark, path, _CHECK_SCHEMA)

    def publish(self, relations: tuple[str, ...] = BUILD_ORDER) -> dict[str, DataFrame]:
        """Build (or reuse) the relations and expose each as a temporary view
        named after it, with the input tables, for SQL users of the session."""
        self.inputs.ledger.createOrReplaceTempView("ingest_batches")
        self.inputs.raw.createOrReplaceTempView("raw_records")
        out = {}
        for relation in relations:
            out[relation] = self.table(relation)
            out[relation].createOrReplaceTempView(relation)
        return out

    # -- shortcuts ---------------------------------------------------------------
    def silver(self) -> DataFrame:
        return self.table("silver_measurements")

    def fact(self) -> DataFrame:
        return self.table("hourly_fact")


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def layers_for(spark: SparkSession, data_dir: str) -> Layers:
    """Layers of the ledger and raw table in ``data_dir``, shared by all queries of a session.

    The folder name is derived from the size and modification time of every
    input file, so changed inputs get fresh layers.
    """
    prepare(spark)
    signature = "|".join(
        [
            LAYOUT_VERSION,
            store.file_signature(spark, table_path(data_dir, LEDGER_TABLE)),
            store.file_signature(spark, table_path(data_dir, RAW_TABLE)),
        ]
    )
    digest = hashlib.sha256(signature.encode()).hexdigest()[:24]
    root = f"{checkpoint_root(spark)}/roadlake/layers/{digest}"
    cache_key = (id(spark), root)
    if cache_key not in _OPEN_LAYERS:
        _OPEN_LAYERS[cache_key] = Layers(spark, read_inputs(spark, data_dir), root)
    return _OPEN_LAYERS[cache_key]


# Layers opened in this process, so a relation's folder is listed once per session.
_OPEN_LAYERS: dict[tuple[int, str], Layers] = {}


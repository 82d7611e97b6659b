"""Reports maintained from raw tables read as streams.

Each job reads a table as a file stream with a declared schema, keeps its state
(seen keys, running aggregates) in the Structured Streaming checkpoint, and upserts the
rows that changed in each micro-batch into a result table.

The result table is a merge-on-read change log: micro-batch ``b`` writes the rows it
changed to ``<table>/batch_id=b``, overwriting that folder if the batch is replayed
after a failure, so every batch is written exactly once. Readers take the newest row
per key (:func:`read_upserts`). Restarting with the same checkpoint resumes after the
last committed batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions import is_none_text
from tessera.session import checkpoint_root
from tessera.sources import SCHEMAS, read_table
from tessera.sources.tables import table_path

BATCH_COLUMN = "batch_id"


def stream_source(root: str, name: str) -> str:
    """The files of table ``name`` below ``root`` as a glob pattern. A file stream needs a
    folder or a pattern; the pattern also matches a table stored as a single file."""
    return table_path(root, name) + "*"


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream from a landing folder or a glob pattern."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def upsert_writer(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing a micro-batch's changed rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
    return write


def read_upserts(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current rows of an upsert table: the newest version of each key."""
    try:
        log = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), BATCH_COLUMN).alias("v"))
    return latest.select(*keys, "v.*").select(*cols)


def run_to_end(df: DataFrame, table: str, checkpoint: str, mode: str = "update") -> None:
    """Processes everything available now, then stops (a restartable batch-style run)."""
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
           .foreachBatch(upsert_writer(table)).trigger(availableNow=True).start())
    q.awaitTermination()


def _locations(spark: SparkSession, job: str, out: str | None) -> tuple[str, str]:
    base = out or f"{checkpoint_root(spark)}/streams/{job}-{uuid.uuid4().hex[:12]}"
    return f"{base}/table", f"{base}/checkpoint"

# ------------------------------------------------------------------- runner KPIs

RUNNER_KPI_SCHEMA = "runner_id BIGINT, orders BIGINT, delivered BIGINT"


def runner_kpis_stream(runner_stream: DataFrame) -> DataFrame:
    """Orders handled and delivered per courier; a repeated order id counts once however
    far apart its copies arrive (seen ids live in the checkpoint)."""
    seen_once = runner_stream.dropDuplicates(["order_id"])
    return seen_once.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_none_text("cancellation")).alias("delivered"))


def maintain_runner_kpis(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> None:
    run_to_end(runner_kpis_stream(read_stream(spark, source, "runner_orders", files_per_trigger)), table, checkpoint)


def stream_runner_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-courier KPIs after streaming the whole courier table."""
    table, ckpt = _locations(spark, "runner_kpis", out)
    maintain_runner_kpis(spark, stream_source(root, "runner_orders"), table, ckpt)
    return read_upserts(spark, table, ["runner_id"], RUNNER_KPI_SCHEMA)

# ------------------------------------------------------------------ current plan

CURRENT_PLAN_SCHEMA = "customer_id BIGINT, plan_id INT, since DATE"


def current_plan_stream(sub_stream: DataFrame) -> DataFrame:
    """Each customer's latest event (start date, then the higher plan); repeats and
    arrival order change nothing because the maximum is idempotent and commutative."""
    latest = sub_stream.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id")).alias("m"))
    return latest.select("customer_id", F.col("m.plan_id").alias("plan_id"), F.col("m.start_date").alias("since"))


def maintain_current_plan(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    run_to_end(current_plan_stream(read_stream(spark, source, "subscriptions", files_per_trigger)), table, checkpoint)


def stream_current_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each customer's current plan, after streaming the whole subscription log."""
    table, ckpt = _locations(spark, "current_plan", out)
    maintain_current_plan(spark, stream_source(root, "subscriptions"), table, ckpt)
    return read_upserts(spark, table, ["customer_id"], CURRENT_PLAN_SCHEMA)

# ------------------------------------------------------------- category affinity

AFFINITY_SCHEMA = "customer_id BIGINT, category STRING, rentals BIGINT, latest TIMESTAMP_NTZ"


def category_affinity_stream(rental_stream: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals and latest rental per customer and category from a rental stream joined to
    static inventory and film tables. Seen rental ids live in the checkpoint; no
    watermark is set, so late rentals always count."""
    once = rental_stream.select("rental_id", "customer_id", "rental_date", "inventory_id").dropDuplicates(["rental_id"])
    inter = (once.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                 .join(film.select("film_id", "category"), "film_id"))
    return inter.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("rentals"),
                                                        F.max("rental_date").alias("latest"))


def maintain_category_affinity(spark: SparkSession, source: str, root: str, table: str, checkpoint: str,
                               files_per_trigger: int | None = None) -> None:
    df = category_affinity_stream(read_stream(spark, source, "rental", files_per_trigger),
                                  read_table(spark, root, "inventory"), read_table(spark, root, "film"))
    run_to_end(df, table, checkpoint)


def stream_category_affinity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rentals and latest rental per customer and category, after streaming the whole rental
    table."""
    table, ckpt = _locations(spark, "category_affinity", out)
    maintain_category_affinity(spark, stream_source(root, "rental"), root, table, ckpt)
    return read_upserts(spark, table, ["customer_id", "category"], AFFINITY_SCHEMA)

# ------------------------------------------------------------------ hourly items

HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, items BIGINT, orders BIGINT"
# The maintained state: the lines of each order in each hour.
HOURLY_STATE_SCHEMA = "order_id BIGINT, window_start TIMESTAMP_NTZ, items BIGINT"


def _hour_start(ts) -> Column:
    """Start of the calendar hour of a zone-less timestamp, built from its parts so that
    no session time zone is involved."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_orders_stream(lines: DataFrame) -> DataFrame:
    """Lines per order and calendar hour of order time. No watermark is set, so a line counts
    however late it comes; the seen orders are state that a long-running job keeps in the
    RocksDB state store."""
    return (lines.select("order_id", _hour_start("order_time").alias("window_start"))
            .groupBy("order_id", "window_start").agg(F.count(F.lit(1)).alias("items")))


def maintain_hourly_items(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    run_to_end(hourly_orders_stream(read_stream(spark, source, "pizza_orders", files_per_trigger)), table, checkpoint)


def read_hourly_items(spark: SparkSession, table: str) -> DataFrame:
    """Hourly totals: lines and different orders of every hour window."""
    orders = read_upserts(spark, table, ["order_id", "window_start"], HOURLY_STATE_SCHEMA)
    return (orders.groupBy("window_start").agg(F.sum("items").alias("items"), F.count("order_id").alias("orders"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "items", "orders"))


def write_finished_hours(spark: SparkSession, table: str, before: dt.datetime, path: str) -> None:
    """Writes the hour windows that ended by ``before`` to ``path``, a new location."""
    finished = F.col("window_end") <= F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz")
    read_hourly_items(spark, table).filter(finished).write.parquet(path)


def stream_hourly_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines and distinct orders per hour of order time, after streaming the whole
    order-line table."""
    table, ckpt = _locations(spark, "hourly_items", out)
    maintain_hourly_items(spark, stream_source(root, "pizza_orders"), table, ckpt)
    return read_hourly_items(spark, table)


# Plain-SQL statements of the final state each stream reaches once the whole table has
# been read; the tests compare the streamed tables with them.
STREAM_RUNNER_KPIS_SQL = """
SELECT runner_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null', 'nan')) AS delivered
FROM runner_orders GROUP BY 1
"""

STREAM_CURRENT_PLAN_SQL = """
SELECT customer_id, arg_max(plan_id, (start_date - DATE '1970-01-01') * 10 + plan_id) AS plan_id, max(start_date) AS since
FROM subscriptions GROUP BY 1
"""

STREAM_CATEGORY_AFFINITY_SQL = """
SELECT r.customer_id, f.category, count(*) AS rentals, max(r.rental_date) AS latest
FROM (SELECT DISTINCT rental_id, customer_id, rental_date, inventory_id FROM rental) r
JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id GROUP BY 1, 2
"""

STREAM_HOURLY_ITEMS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS items, count(DISTINCT order_id) AS orders
FROM pizza_orders GROUP BY 1, 2
"""

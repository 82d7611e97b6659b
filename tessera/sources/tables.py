"""Raw tables as their jobs receive them, read with declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a declared
schema keeps a job's types fixed whatever the files say, skips schema inference and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # food delivery and subscriptions
    "pizza_orders": "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, "
                    "extras STRING, order_time TIMESTAMP_NTZ",
    "runner_orders": "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
                     "duration STRING, cancellation STRING",
    "pizza_menu": "pizza_id INT, pizza_name STRING, toppings STRING, price INT",
    "toppings": "topping_id INT, topping_name STRING",
    "plans": "plan_id INT, plan_name STRING, price DECIMAL(9,2)",
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    # film rentals
    "rental": "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
              "return_date TIMESTAMP_NTZ, staff_id BIGINT",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "film": "film_id BIGINT, title STRING, rating STRING, category STRING, release_year INT, "
            "length_min INT, actors ARRAY<STRUCT<actor_id: BIGINT, first_name: STRING, last_name: STRING>>",
    # workforce
    "employee": "id BIGINT, birth_date DATE, first_name STRING, last_name STRING, gender STRING, hire_date DATE",
    "salary": "employee_id BIGINT, amount BIGINT, from_date DATE, to_date DATE",
    "job_history": "employee_id BIGINT, kind STRING, value STRING, from_date DATE, to_date DATE",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).rental`` reads ``<root>/rental.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

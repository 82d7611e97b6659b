"""Publishing tables that people read while they are replaced."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, table: str, folder: str) -> str:
    """Writes ``df`` as a new version below ``folder`` and then points the catalog's ``table`` to
    it. Returns the version's location.

    The switch is one change in the catalog. Until then readers get the previous version whole,
    and queries that already run on it can end, as its files stay. Remove old versions when no
    query reads them any more. A failed write leaves the table as it was.
    """
    spark = df.sparkSession
    location = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    path = location.replace("'", "\\'")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    elif spark.table(table).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        raise ValueError(f"the columns of {table} have changed; give the new ones a table of their own")
    return location

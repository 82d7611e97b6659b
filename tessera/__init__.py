"""tessera: analytics jobs for a food-delivery business, a film rental chain and a
workforce system, written as Spark DataFrame plans.

Every job is a function of DataFrames (or of a SparkSession and a folder of Parquet
tables) that returns a DataFrame. Nothing is collected to the driver; Catalyst plans
each job, so the same code runs on a laptop or on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

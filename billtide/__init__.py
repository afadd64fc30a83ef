"""billtide: cloud billing analytics on Spark.

Reads monthly billing CSV exports, cleans and validates them, loads them into a
Parquet star schema (project, service, sku, cost) and answers cost questions as
ordinary Spark DataFrames.
"""

from billtide.schema import Warehouse

__all__ = ["Warehouse"]

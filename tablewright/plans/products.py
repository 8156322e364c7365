"""Reporting queries on product data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.operators.aggregates import group_mean
from tablewright.sources.parquet import load_table


def brand_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean retail price per brand."""
    products = load_table(spark, data_dir, "part")
    return group_mean(
        products, [col("p_brand").alias("brand")], "p_retailprice", "average_price"
    )


BRAND_AVERAGE_PRICE_SQL = """
SELECT p_brand AS brand, avg(p_retailprice) FILTER (isfinite(p_retailprice)) AS average_price FROM part GROUP BY 1
"""

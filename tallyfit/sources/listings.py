"""Rental listing observations, with prices stored as free text entered by hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyfit.functions.parsing import prevent_inlining, parse_decimal
from tallyfit.operators import moments


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Parse ``price`` as a number and drop listings where it is missing or invalid."""
    parsed = listings.withColumn("price", prevent_inlining(parse_decimal(col("price"))))
    return parsed.filter(col("price").isNotNull())


def price_statistics() -> list[Column]:
    """Return the ``n_prices``, ``mean_price`` and ``var_sample`` columns for a price summary."""
    return [
        col("n").alias("n_prices"),
        col("mean").alias("mean_price"),
        moments.variance().alias("var_sample"),
    ]

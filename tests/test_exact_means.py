"""Means of means truncate exactly, also right beside a cent boundary."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.functions.numeric import exact_mean, truncate_guarded


def test_boundary_is_kept_and_not_crossed(spark):
    thirds = spark.createDataFrame([(1, 3), (1, 3), (7, 3)], "total long, n long")
    mean = F.sum(exact_mean(F.col("total"), F.col("n"))) / F.lit(3).cast("decimal(20,0)")
    assert thirds.agg(truncate_guarded(mean)).first()[0] == Decimal("1.00")
    below = spark.sql("SELECT CAST('0.9999999999999' AS DECIMAL(38,18)) AS m")
    assert below.select(truncate_guarded(F.col("m"))).first()[0] == Decimal("0.99")

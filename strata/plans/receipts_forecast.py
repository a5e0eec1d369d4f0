"""Weekly forecast of the cases that warehouses receive, to plan dock staff.

Receipts swing widely from week to week without a lasting trend or season, so
the best guide is a warehouse's mean over the past year. That mean carries noise
itself. It is therefore drawn towards the mean of all warehouses, by as much as
the differences between warehouses can be explained by noise alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_yyyymmdd, plain_digits_to_long
from strata.sources.tables import raw_table

ORIGIN = dt.date(2024, 10, 7)
PAST_WEEKS = 52


def weekly_cases(receipts: DataFrame) -> DataFrame:
    """Cases per warehouse and week (by its Monday) of UBS purchase orders; rows
    without a warehouse, a real day of receipt or a readable number are left out."""
    rows = receipts.select(F.col("RPOH_WHSNAM").alias("warehouse"),
                           F.trunc(parse_yyyymmdd("RPOH_RCVDAT"), "week").alias("week_start"),
                           plain_digits_to_long("RPOH_CASES_1").try_cast("int").alias("cases")).dropna()
    return rows.groupBy("warehouse", "week_start").agg(F.sum("cases").alias("cases"))


def forecast_weeks(weekly: DataFrame, origin: dt.date = ORIGIN, horizon: int = 8) -> DataFrame:
    """Forecast and actual cases for ``horizon`` weeks from ``origin``, a Monday.

    Covers the warehouses with a receipt in the year before ``origin``, and learns
    from nothing later.
    """
    if origin.weekday():
        raise ValueError(f"{origin} is not a Monday")
    past = weekly.where(F.col("week_start").between(origin - dt.timedelta(weeks=PAST_WEEKS),
                                                    origin - dt.timedelta(weeks=1)))
    # Weeks without a receipt count as zeros: they add nothing to either sum.
    mean = F.sum("cases") / PAST_WEEKS
    squares = F.sum(F.col("cases").cast("double") * F.col("cases")) / PAST_WEEKS
    levels = past.groupBy("warehouse").agg(mean.alias("mean"), ((squares - mean * mean) / PAST_WEEKS).alias("noise"))
    overall, spread, noise = levels.agg(F.avg("mean"), F.var_pop("mean"), F.avg("noise")).first()
    own = max(0.0, 1 - noise / spread) if spread else 1.0
    forecast = F.lit(own) * F.col("mean") + F.lit((1 - own) * (overall or 0.0))
    weeks = F.array(*(F.lit(origin + dt.timedelta(weeks=w)) for w in range(horizon)))
    planned = levels.select("warehouse", F.explode(weeks).alias("week_start"), forecast.alias("forecast_cases"))
    return planned.join(weekly, ["warehouse", "week_start"], "left").select(
        "warehouse", "week_start", "forecast_cases", F.coalesce("cases", F.lit(0)).cast("bigint").alias("actual_cases"))


def warehouse_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast per warehouse and week, beside what was received."""
    return forecast_weeks(weekly_cases(raw_table(spark, raw_dir, "ubs_landing")))

"""Forecasts each country's brewery count from its trend across snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.counts import daily_counts
from hoplake.operators.timeline import Timeline


def forecast_counts(snapshots: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Return ``daily_growth`` and ``forecast_count`` for each country with at least two dates.

    Uses the Theil-Sen estimator (the median slope over all pairs of dates), which is robust to
    an incomplete snapshot. Counts are first aggregated into one time series per country, so the
    number of pairs depends only on the number of dates, not on the number of listings.
    """
    day_offset = F.date_diff("snapshot_date", Timeline.of(snapshots).latest())
    observation = F.struct(day_offset.alias("x"), F.col("brewery_count").alias("y"))
    countries = (
        daily_counts(snapshots, "country")
        .groupBy("country")
        .agg(
            F.count("*").alias("date_count"),
            F.collect_list(observation).alias("series"),
        )
        .filter(F.col("date_count") > 1)
    )
    series = F.col("series")
    growth = F.col("daily_growth")

    def slopes_from(start: Column) -> Column:
        later_points = F.filter(series, lambda end: end.x > start.x)
        return F.transform(
            later_points, lambda end: (end.y - start.y) / (end.x - start.x)
        )

    projections = F.transform(
        series, lambda point: point.y + growth * (days_ahead - point.x)
    )
    return (
        countries.withColumn(
            "slopes", F.sort_array(F.flatten(F.transform(series, slopes_from)))
        )
        .withColumn("daily_growth", _median(F.col("slopes")))
        .withColumn("projections", F.sort_array(projections))
        .withColumn(
            "forecast_count", F.greatest(_median(F.col("projections")), F.lit(0.0))
        )
        .select("country", "date_count", growth, "forecast_count")
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2

"""Reports on ride demand over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.labels import month_label, season
from pedalflow.functions.times import DAY, daypart, has_valid_month, year_month
from pedalflow.operators.frequency import sums, value_counts, with_share
from pedalflow.operators.intervals import daily_peak_overlap
from pedalflow.sources.trips import dated_rides, dated_trips
from pedalflow.storage.workspace import materialize_with_metrics


def trips_at_time(trips: DataFrame, time: str = "18:00:00") -> DataFrame:
    """Return trips whose time-of-day string exactly matches ``time``."""
    return trips.filter(F.col("hour") == time)


def trips_in_month(trips: DataFrame, month: int | str) -> DataFrame:
    """Return trips in the given month, across all years."""
    return trips.filter(F.col("month") == f"{int(month):02d}")


def rides_by_day(trips: DataFrame, month: int | str | None = None) -> DataFrame:
    """Return ``year, month, day, rides`` for days with rides, optionally filtered by month.

    Dates are grouped as raw strings, so an invalid date such as 30 February gets its own row.
    """
    filtered_df = trips if month is None else trips_in_month(trips, month)
    # Aggregate first so validation runs once per distinct date instead of once per trip.
    counts_df = value_counts(
        filtered_df, F.substring("start_text", 1, 10).alias("start_text")
    )
    validated_df = counts_df.withColumn(
        "rides", F.when(has_valid_month("start_text"), F.col("rides"))
    )
    return validated_df.filter("rides > 0").selectExpr(
        "substr(start_text, 1, 4) AS year",
        "substr(start_text, 6, 2) AS month",
        "substr(start_text, 9, 2) AS day",
        "rides",
    )


def months_from_days(daily_df: DataFrame) -> DataFrame:
    """Roll :func:`rides_by_day` up to months, averaging only over days with rides."""
    monthly_df = daily_df.groupBy("year", "month").agg(
        *sums("rides"), F.count("*").alias("active_days")
    )
    return monthly_df.withColumn("label", month_label("month")).selectExpr(
        "year",
        "month",
        "label",
        "rides",
        "active_days",
        "rides / active_days AS avg_daily_rides",
    )


def seasons_from_months(monthly_df: DataFrame) -> DataFrame:
    """Roll months up to seasons, summing their ride counts and daily averages."""
    return monthly_df.groupBy("year", season("month").alias("season")).agg(
        *sums("rides"), F.sum("avg_daily_rides").alias("sum_monthly_avg")
    )


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Compute ``year, month, label, rides, active_days, avg_daily_rides`` in a single scan."""
    return months_from_days(rides_by_day(trips))


def seasonal_demand(trips: DataFrame) -> DataFrame:
    """Compute ``sum_monthly_avg`` per year and season, and its ``share_pct`` of the year."""
    seasonal_df = with_share(
        seasons_from_months(monthly_demand(trips)), "sum_monthly_avg", ["year"]
    )
    # Round away floating-point error first so that exact halves round up.
    share_pct_expr = "round(round(100 * share, 9), 1) AS share_pct"
    return seasonal_df.selectExpr("year", "season", "sum_monthly_avg", share_pct_expr)


def season_share(trips: DataFrame) -> DataFrame:
    """Return only ``year, season, share_pct`` from :func:`seasonal_demand`."""
    return seasonal_demand(trips).drop("sum_monthly_avg")


def daily_rides(trips: DataFrame) -> DataFrame:
    """Count ``rides`` per ``ride_date`` for trips with a valid start timestamp."""
    return value_counts(dated_trips(trips), "ride_date")


def station_day_counts(trips: DataFrame) -> DataFrame:
    """Count departures per non-null start station and date as ``station, ride_date, rides``."""
    departures_df = dated_trips(trips.filter("start_station IS NOT NULL"))
    return value_counts(
        departures_df, F.col("start_station").alias("station"), "ride_date"
    )


def demand_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of ride count and mean travel time by season, daypart, user type and age.

    ``rolled_up`` is the grouping ID, with bits 8, 4, 2 and 1 marking the aggregated dimensions. The
    16 grouping sets are computed from a finest-grain pre-aggregation rather than from the trips.
    """
    aggregated_df = (
        dated_trips(trips)
        .groupBy(
            season(F.month("ride_date")).alias("season"),
            daypart(F.hour("started_at")).alias("daypart"),
            "user_type",
            "age",
        )
        .agg(
            F.count("*").alias("rides"),
            F.count("travel_time").alias("timed"),
            F.sum("travel_time").alias("seconds"),
        )
    )
    dimensions = ["season", "daypart", "user_type", "age"]
    cube_df = aggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sums("rides"),
        F.expr("try_divide(sum(seconds), sum(timed)) AS avg_seconds"),
    )
    return cube_df.select("rolled_up", *dimensions, "rides", "avg_seconds")


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Count rides per user type, weekday (1 is Monday) and hour.

    ``share`` is the fraction of the user type's rides. ``avg_rides`` is averaged over the dates
    that fall on that weekday and have at least one ride of any user type.
    """
    hourly_df = value_counts(
        dated_trips(trips), "user_type", "ride_date", F.hour("started_at").alias("hour")
    )
    weekday_window = Window.partitionBy("weekday")
    profile_df = (
        hourly_df.selectExpr("*", "weekday(ride_date) + 1 AS weekday")
        .withColumn(
            "date_number", F.dense_rank().over(weekday_window.orderBy("ride_date"))
        )
        .withColumn("service_days", F.max("date_number").over(weekday_window))
        .groupBy("user_type", "weekday", "hour", "service_days")
        .agg(*sums("rides"))
    )
    return with_share(profile_df, "rides", ["user_type"]).selectExpr(
        "user_type",
        "weekday",
        "hour",
        "rides",
        "share",
        "rides / service_days AS avg_rides",
    )


def daily_demand_trend(trips: DataFrame) -> DataFrame:
    """Compute daily rides, 7-day moving average, week-over-week change and year-to-date total.

    Covers every date of each month with rides. Each daily count is exploded to the dates that
    depend on it and to the rest of its month, which also fills in missing dates.
    """
    date_range_expr = (
        "sequence(trunc(source, 'month'), greatest(last_day(source), source + 7))"
    )
    counts_df = daily_rides(trips).toDF("source", "count")
    counts_df = counts_df.selectExpr("*", f"explode({date_range_expr}) AS ride_date")
    daily_df = (
        counts_df.selectExpr("*", "datediff(ride_date, source) AS days_back")
        .groupBy("ride_date")
        .agg(
            F.expr("sum(IF(days_back = 0, count, 0)) AS rides"),
            F.expr("sum(IF(days_back BETWEEN 0 AND 6, count, 0)) / 7 AS avg_7d"),
            F.expr("sum(IF(days_back = 7, count, 0)) AS week_before"),
            F.expr("any(last_day(ride_date) = last_day(source)) AS in_service_month"),
        )
    )
    ytd_rides = F.sum("rides").over(
        Window.partitionBy(F.year("ride_date")).orderBy("ride_date")
    )
    return daily_df.filter("in_service_month").select(
        "ride_date",
        "rides",
        "avg_7d",
        F.expr("rides - week_before AS week_change"),
        ytd_rides.alias("year_to_date"),
    )


def rain_effect_by_month(
    trips: DataFrame, weather: DataFrame, min_rain_mm: float = 1.0
) -> DataFrame:
    """Count wet and dry days with rides per month, with their mean rides and wet-to-dry ratio."""
    rainfall_df = weather.filter("abs(rain_mm) < double('infinity')").select(
        F.col("obs_date").alias("ride_date"),
        (F.col("rain_mm") >= min_rain_mm).alias("wet"),
    )
    return (
        daily_rides(trips)
        .join(rainfall_df, "ride_date")
        .groupBy(year_month("ride_date").alias("ride_month"))
        .agg(
            F.expr("count_if(wet) AS wet_days"),
            F.expr("count_if(NOT wet) AS dry_days"),
            F.expr("avg(rides) FILTER (WHERE wet) AS avg_wet_rides"),
            F.expr("avg(rides) FILTER (WHERE NOT wet) AS avg_dry_rides"),
        )
        .selectExpr("*", "avg_wet_rides / avg_dry_rides AS wet_to_dry")
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Compute daily ride starts, peak concurrent rides and the time the peak is first reached.

    Uses deduplicated rides. Rides longer than a day are treated as lost bikes and excluded.
    """
    rides_df = dated_rides(trips).filter(f"travel_time BETWEEN 1 AND {DAY}")
    peaks_df = daily_peak_overlap(rides_df, "started_at", "travel_time")
    return peaks_df.toDF("ride_date", "rides", "peak_bikes", "peak_at")


def station_demand_anomalies(
    trips: DataFrame, lookback_weeks: int = 4, z_threshold: float = 3
) -> DataFrame:
    """Flag anomalies in daily station demand against the same weekday in previous weeks.

    A count's standard deviation is roughly the square root of its mean, so a day is ``high`` or
    ``low`` when it differs from ``expected`` by more than ``z_threshold * sqrt(expected + 1)``.
    Days with no rides are also evaluated, up to the last date in the data.
    """
    counts_df, metrics = materialize_with_metrics(
        station_day_counts(trips), last=F.max(F.unix_date("ride_date"))
    )
    exploded_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {lookback_weeks})) AS weeks_on"
    )
    daily_df = (
        exploded_df.withColumn("ride_date", F.expr("ride_date + 7 * weeks_on"))
        .filter(F.unix_date("ride_date") <= F.lit(metrics["last"]))
        .groupBy("station", "ride_date")
        .agg(
            F.expr("sum(IF(weeks_on = 0, rides, 0)) AS rides"),
            F.expr(f"sum(IF(weeks_on > 0, rides, 0)) / {lookback_weeks} AS expected"),
        )
    )
    is_within_threshold = (
        f"pow(rides - expected, 2) <= {z_threshold**2} * (expected + 1)"
    )
    label_expr = f"""CASE WHEN {is_within_threshold} THEN 'normal'
                       WHEN rides > expected THEN 'high' ELSE 'low' END"""
    return daily_df.withColumn("verdict", F.expr(label_expr))

"""Seven-day forecast of each term's daily volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.operators.trends import build_daily_series
from moodtide.options import InvalidOption
from moodtide.sources.workspace import materialize

DAYS_PER_WEEK = 7


def _weekday_factors(training: DataFrame) -> list[float]:
    """Return day-of-week seasonality factors: each weekday's volume across all terms relative to the average day."""
    daily_volume = (F.sum("matches") + 1) / F.count_distinct("day")
    volumes = dict(
        training.groupBy(F.col("day") % DAYS_PER_WEEK).agg(daily_volume).collect()
    )
    average = sum(volumes.values()) / DAYS_PER_WEEK
    return [volumes[day] / average if volumes else 1.0 for day in range(DAYS_PER_WEEK)]


def forecast_week(
    tagged: DataFrame, first_day: date, last_day: date, level_days: int = 14
) -> DataFrame:
    """Return the ``forecast``, actual ``matches`` and prior-week ``baseline`` for the seven days after ``last_day``.

    A forecast is the term's level times a day-of-week factor. The factors are pooled across all terms, because most
    have too little volume to estimate their own. The level is the deseasonalized median of the last ``level_days``
    training days, so a one-day spike does not carry over into the forecast.
    """
    training_days = (last_day - first_day).days + 1
    if training_days < DAYS_PER_WEEK:
        raise InvalidOption(
            f"a forecast needs at least {DAYS_PER_WEEK} training days, got {training_days}"
        )
    series = materialize(
        build_daily_series(tagged, first_day, last_day + timedelta(days=DAYS_PER_WEEK))
    )
    active_series = series.filter(F.array_max(F.slice("series", 1, training_days)) > 0)
    day = F.col("day")
    daily_counts = active_series.select(
        "term", "series", F.posexplode("series").alias("day", "matches")
    )

    training = daily_counts.filter(day < training_days)
    factor = F.get(F.lit(_weekday_factors(training)), day % DAYS_PER_WEEK)
    recent = training.filter(day >= training_days - level_days)
    levels = recent.groupBy("term").agg(
        F.median(F.col("matches") / factor).alias("level")
    )
    return (
        daily_counts.filter(day >= training_days)
        .join(levels, "term")
        .select(
            "term",
            F.date_add(F.lit(first_day), day).alias("post_day"),
            "matches",
            F.get("series", day - DAYS_PER_WEEK).alias("baseline"),
            (F.col("level") * factor).alias("forecast"),
        )
    )

"""Traffic of the log over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.access_log import HOURLY_REQUESTS_SQL, parsed_requests, utc_hour
from tally.session import materialize, read_table

HOURS_PER_WEEK = 168
#: Turns a median distance into a standard deviation, for normally spread values.
DEVIATION = 1.4826


def unusual_hours(requests: DataFrame, limit: float = 3.0) -> DataFrame:
    """Every UTC hour from the first request to the last, beside what is usual at that time of the week.

    expected is the median of all hours with the same weekday and hour of day,
    spread their median distance from it. score counts the hour's distance in
    typical deviations, of which there is at least what chance alone would give;
    beyond ``limit`` the hour is unusual.
    """
    counts = materialize(requests.sparkSession, requests.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(F.count("*").alias("n")))
    ends = counts.agg(F.min(F.unix_seconds("hour")).alias("first"), F.max(F.unix_seconds("hour")).alias("last")).where("first is not null")
    hours = ends.select(F.explode(F.sequence("first", "last", F.lit(3600))).alias("hour")).select(F.timestamp_seconds("hour").alias("hour"))
    slot = F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(HOURS_PER_WEEK)).alias("slot")
    hours = hours.join(counts, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("n"), slot)
    hours = hours.join(hours.groupBy("slot").agg(F.median("n").alias("expected")), "slot")
    hours = hours.join(hours.groupBy("slot").agg(F.median(F.abs(F.col("n") - F.col("expected"))).alias("spread")), "slot")
    score = (F.col("n") - F.col("expected")) / F.greatest(DEVIATION * F.col("spread"), F.sqrt("expected"), F.lit(1.0))
    return hours.select("hour", "n", "expected", "spread", score.alias("score"), (F.abs(score) > limit).alias("unusual"))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour of the log, whether its traffic departs from what is usual at that time of the week."""
    return unusual_hours(parsed_requests(read_table(spark, tables_dir, "access_log")))


# Reference SQL (DuckDB dialect) over the raw table, stating what the job above returns.

TRAFFIC_ANOMALIES_SQL = f"""
WITH c AS ({HOURLY_REQUESTS_SQL}),
h AS (SELECT unnest(generate_series((SELECT min(hour) FROM c), (SELECT max(hour) FROM c), INTERVAL 1 HOUR)) AS hour),
f AS (SELECT hour, coalesce(n, 0) AS n, dayofweek(hour) AS d, hour(hour) AS t FROM h LEFT JOIN c USING (hour)),
e AS (SELECT *, median(n) OVER (PARTITION BY d, t) AS expected FROM f),
s AS (SELECT *, median(abs(n - expected)) OVER (PARTITION BY d, t) AS spread FROM e),
r AS (SELECT hour, n, expected, spread, (n - expected) / greatest(1.4826 * spread, sqrt(expected), 1) AS score FROM s)
SELECT *, abs(score) > 3 AS unusual FROM r
"""

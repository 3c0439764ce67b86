"""Feed delivery monitoring: missing deliveries, volume anomalies, late arrivals and duplicate files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_of, utc_day
from ordermill.functions.logic import first_matching_label
from ordermill.operators.cleaning import clean
from ordermill.operators.joins import splittable_join
from ordermill.operators.picking import first_per_key
from ordermill.operators.spend import dated
from ordermill.schemas import SUMMARY_KEY, Feed
from ordermill.sources.landing import Landing

# The baseline volume is the median over this many preceding days and requires a week of history.
_BASELINE_DAYS = 28
_MIN_BASELINE_DAYS = 7


def compute_daily_volumes(drops: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's `row_count` for each UTC day with a delivery."""
    by_day = drops.groupBy(
        F.lit(feed.name).alias("feed"), utc_day("loaded_at").alias("delivered_on")
    )
    return by_day.agg(F.count("*").alias("row_count"))


def detect_volume_anomalies(
    volumes: DataFrame, factor: int = 2, as_of: date | None = None
) -> DataFrame:
    """Label each day from a feed's first delivery to `as_of` as missing, no_baseline, low, high or ok.

    Low and high mean more than `factor` times off the baseline. `as_of` defaults to the latest day of
    any feed, so a stopped feed is reported as missing. The baseline is a median, which is robust to
    full extracts and outages. The windows operate on one row per feed and day.
    """
    day = F.col("delivered_on")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    feed_window = Window.partitionBy("feed").orderBy("delivered_on")
    last_day = F.lit(as_of) if as_of else F.max(day).over(Window.partitionBy())
    volumes = volumes.withColumn("last_day", last_day).filter(
        "delivered_on <= last_day"
    )
    gap_end = F.coalesce(F.date_sub(F.lead(day).over(feed_window), 1), "last_day")
    calendar = (
        volumes.withColumn("until", gap_end)
        .select(
            "feed",
            row_count,
            F.posexplode(F.sequence(day, "until")).alias("quiet_days", "delivered_on"),
        )
        .select(
            "feed",
            day,
            F.when(F.col("quiet_days") == 0, row_count).otherwise(0).alias("row_count"),
        )
    )
    prior_counts = F.sort_array(
        F.collect_list(row_count).over(feed_window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    median = F.get("preceding", ((F.size("preceding") - 1) / 2).cast("int"))
    status = first_matching_label(
        {
            "missing": row_count == 0,
            "no_baseline": baseline.isNull(),
            "low": row_count * factor < baseline,
            "high": row_count > baseline * factor,
        }
    )
    return (
        calendar.withColumn("preceding", prior_counts)
        .withColumn(
            "usual_rows", F.when(F.size("preceding") >= _MIN_BASELINE_DAYS, median)
        )
        .select(
            "feed",
            day,
            row_count,
            baseline,
            F.coalesce(status, F.lit("ok")).alias("status"),
        )
    )


def compute_arrival_delays(order_drops: DataFrame) -> DataFrame:
    """Count orders per order month, bucketed by days from order date to first clean delivery.

    The first drop is a full extract, so its orders have no meaningful delay and are counted separately.
    """
    orders = dated(clean(order_drops)).select(*SUMMARY_KEY, "loaded_at", "order_day")
    is_after_first_drop = (
        F.col("loaded_at") > order_drops.agg(F.min("loaded_at")).scalar()
    )
    delay = F.col("delay")
    return (
        first_per_key(orders, SUMMARY_KEY)
        .withColumn(
            "delay",
            F.when(is_after_first_drop, F.datediff(utc_day("loaded_at"), "order_day")),
        )
        .groupBy(month_of("order_day").alias("order_month"))
        .agg(
            F.count_if(delay.isNull()).alias("in_first_drop"),
            F.count_if(delay <= 0).alias("on_time"),
            F.count_if(delay.between(1, 7)).alias("within_7_days"),
            F.count_if(delay.between(8, 30)).alias("within_30_days"),
            F.count_if(delay > 30).alias("after_30_days"),
            F.max(delay).alias("max_days_late"),
        )
    )


def find_duplicate_files(landing: Landing) -> DataFrame:
    """Find files with records whose content duplicates an earlier file in the feed, regardless of name.

    The fingerprint XORs 128-bit hashes of the numbered lines, so large files can be hashed in parallel.
    """
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line_text")) for salt in range(2)
    ]
    fingerprints = landing.lines.groupBy("file_id").agg(
        F.array(*hash_parts).alias("fingerprint"),
        F.count_if((F.col("line_no") > 1) & (F.col("line_text") != "")).alias(
            "record_count"
        ),
    )
    files = landing.files.join(fingerprints.filter("record_count > 0"), "file_id")
    original_file_id = F.min(F.struct("arrived_at", "file_id"))["file_id"].alias(
        "original_file_id"
    )
    content_key = ["feed", "fingerprint", "record_count"]
    return (
        splittable_join(
            files, files.groupBy(*content_key).agg(original_file_id), content_key
        )
        .filter("file_id != original_file_id")
        .select("file_id", "feed", "file_name", "original_file_id", "record_count")
    )

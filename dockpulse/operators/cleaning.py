"""Deduplication and validation that separate valid from invalid rows, accounting for every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock, conditions
from dockpulse.functions.columns import sum_aggregates
from dockpulse.functions.rates import issue_rate, level_of, percent, state_counts
from dockpulse.operators.readings import full_readings, latest_readings
from dockpulse.schema import RAW_COLUMNS

ACCEPTED, HELD = "accepted", "held"


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw table to one reading per station and bin."""
    return full_readings(raw).select(*RAW_COLUMNS, "rows_merged")


def split_valid_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows, and invalid rows with all their ``reasons``. Duplicates are allowed."""
    reason_exprs = [
        f"CASE WHEN {rule} THEN '{name}' END"
        for name, rule in conditions.FAULT_RULES.items()
    ]
    is_invalid = F.expr(f"({' OR '.join(conditions.FAULT_RULES.values())}) IS TRUE")
    reasons = F.expr(f"concat_ws(',', {', '.join(reason_exprs)})")
    return raw.filter(~is_invalid), raw.filter(is_invalid).withColumn(
        "reasons", reasons
    )


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Mark each whole delivery as accepted or held, based only on its own rows.

    A delivery is held for a missing key, a null or unexpected status, or a duplicate station and
    bin. Invalid counts and late data do not cause a hold, since staging flags those per row.
    """
    key_counts = feed.groupBy("delivery_id", "station_id", clock.time_bin()).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({conditions.MISSING_KEY}) AS missing_key_rows"),
        F.expr(
            f"count_if({conditions.UNEXPECTED_STATUS} IS NOT FALSE) AS bad_status_rows"
        ),
    )
    deliveries = key_counts.groupBy("delivery_id").agg(
        *sum_aggregates(["row_count", "missing_key_rows", "bad_status_rows"]),
        F.expr("count_if(row_count > 1) AS repeated_keys"),
    )
    is_clean = F.expr("missing_key_rows + bad_status_rows + repeated_keys = 0")
    return deliveries.withColumn("action", F.when(is_clean, ACCEPTED).otherwise(HELD))


def priority_after_cleaning(raw: DataFrame) -> DataFrame:
    """Compare each station's priority over all raw rows with its priority over valid readings.

    Deduplication runs first, so an invalid reading is dropped rather than replaced by an older row.
    """

    def compute_scores(df: DataFrame, prefix: str) -> DataFrame:
        counts = df.groupBy("station_id").agg(*state_counts())
        score = percent(issue_rate()).alias(f"{prefix}_score")
        return counts.select(
            "station_id", F.col("total").alias(f"{prefix}_rows"), score
        )

    is_clean = f"{conditions.VALID} AND NOT {conditions.INCONSISTENT_TOTAL}"
    clean_readings = latest_readings(raw).filter(is_clean)
    raw_level = level_of("raw_score")
    clean_level = level_of("clean_score")
    return (
        compute_scores(raw.filter("station_id IS NOT NULL"), "raw")
        .join(compute_scores(clean_readings, "clean"), "station_id", "left")
        .select(
            "station_id",
            "raw_score",
            raw_level.alias("raw_level"),
            F.zeroifnull("clean_rows").alias("clean_readings"),
            "clean_score",
            clean_level.alias("clean_level"),
            (raw_level != clean_level).alias("level_changed"),
        )
    )

"""Change detection for the feed: resent deliveries and revisions to stored readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.conditions import station_state
from dockpulse.operators.readings import (
    STATE_PRECEDENCE,
    with_arrival_tiebreak,
    get_latest_per_bin,
    filter_keyed_rows,
)
from dockpulse.schema import COUNT_COLUMNS, RAW_COLUMNS

# The first matching rule sets a feed bin's outcome. Wrapping in a struct makes nulls compare lowest.
_OUTCOMES = {
    "new": "stored IS NULL",
    "confirmed": "delivered.reported = stored.reported",
    "outdated": "struct(delivered.ts_utc) < struct(stored.ts_utc)",
    "corrected": "true",
}


def _content_hash() -> Column:
    """Build a 128-bit hash of a raw row. Null flags are included because xxhash64 skips nulls."""
    hash_inputs = [*RAW_COLUMNS, *[F.isnull(name) for name in RAW_COLUMNS]]
    return F.struct(*[F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)])


def resent_deliveries(feed: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Return deliveries in which at least ``min_share`` of the rows had already been received.

    Collectors resend old rows under a new delivery id, often mixed with new rows, so the marts
    double-count them. Duplicates within a row's first delivery do not count as resent.
    Row hashes are shuffled instead of full rows.
    """
    hash_counts = feed.groupBy(_content_hash().alias("content"), "delivery_id").agg(
        F.min(F.struct("delivered_at", "record_id")).alias("arrival"),
        F.count("*").alias("copies"),
    )
    new_row_counts = (
        hash_counts.groupBy("content")
        .agg(F.min(F.struct("arrival", "delivery_id", "copies")).alias("first"))
        .groupBy("first.delivery_id")
        .agg(F.sum("first.copies").alias("fresh_rows"))
    )
    return (
        feed.groupBy("delivery_id")
        .agg(
            F.min("delivered_at").alias("delivered_at"), F.count("*").alias("row_count")
        )
        .join(new_row_counts, "delivery_id", "left")
        .withColumn("resent_rows", F.col("row_count") - F.zeroifnull("fresh_rows"))
        .filter(F.col("resent_rows") >= F.col("row_count") * min_share)
        .drop("fresh_rows")
    )


def _reading_structs(df: DataFrame, precedence: Sequence[str], alias: str) -> DataFrame:
    """Pack the latest timestamp, counts, status and state per station and bin into a struct."""
    reported = F.struct(*COUNT_COLUMNS, "status").alias("reported")
    reading = F.struct("ts_utc", reported, station_state().alias("state")).alias(alias)
    return get_latest_per_bin(df, precedence).select("time_bin", "station_id", reading)


def feed_revisions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize, per UTC date, how merging the feed would change the stored readings.

    Each station and bin is classified as *new*, *confirmed* (same counts and status), *outdated*
    (the stored reading was observed later) or otherwise *corrected*. ``state_changes`` counts
    corrections that change the station's state, showing how long a date's metrics keep changing.
    """
    delivered = filter_keyed_rows(feed)
    # A literal bound on the raw column enables predicate pushdown. The margin allows for bins
    # being truncated to microseconds.
    lower_bound = (
        delivered.agg(F.min("tbin_utc")).first()[0] or 0
    ) - 2 * clock.NANOS_PER_MICRO
    stored = filter_keyed_rows(history).filter(f"tbin_utc >= {lower_bound}")
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in _OUTCOMES.items()
    )
    is_state_change = F.expr(
        "outcome = 'corrected' AND delivered.state != stored.state"
    )
    return (
        _reading_structs(
            delivered, with_arrival_tiebreak(STATE_PRECEDENCE), "delivered"
        )
        .join(
            _reading_structs(stored, STATE_PRECEDENCE, "stored"),
            ["time_bin", "station_id"],
            "left",
        )
        .withColumn("outcome", F.expr(f"CASE {when_clauses} END"))
        .groupBy(clock.date_of("time_bin").alias("observation_date"))
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(f"{name}_bins")
                for name in _OUTCOMES
            ],
            F.count_if(is_state_change).alias("state_changes"),
        )
    )

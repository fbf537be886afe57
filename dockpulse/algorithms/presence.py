"""Presence bitmaps that record which stations reported in which time bins.

Exact distinct counts over (station, bin) would shuffle about one row per snapshot. Instead, a
station's 48 bins in a four-hour block are encoded as bits of one integer, which Spark aggregates
before the shuffle. Duplicates set the same bit, so bitmaps of overlapping batches can be merged too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.skew import split_by_bloom_filter
from dockpulse.functions.clock import BIN, add_duration

SLOTS_PER_BLOCK = 48
BLOCK_DURATION = SLOTS_PER_BLOCK * BIN

_SLOT_INDEX_SQL = f"(pmod(unix_micros(time_bin), {BLOCK_DURATION}) div {BIN})"
_SLOT_MASK_SQL = f"shiftleft(1L, CAST(coalesce({_SLOT_INDEX_SQL}, 0) AS INT))"


def block_start() -> Column:
    """Return the start of the block of ``time_bin``. Bins off the five-minute grid keep their offset."""
    return F.expr(
        f"timestamp_micros(unix_micros(time_bin) - {_SLOT_INDEX_SQL} * {BIN}) AS block_start"
    )


def slot() -> Column:
    """Return the index of ``time_bin`` within its block. A null bin maps to slot 0."""
    return F.expr(f"coalesce({_SLOT_INDEX_SQL}, 0) AS slot")


def slot_bitmap_where(condition: str) -> Column:
    """Aggregate a block into a bitmap of the bins in which a row meets the SQL ``condition``."""
    return F.expr(f"bit_or(if({condition}, {_SLOT_MASK_SQL}, 0L))")


def seen_slots_bitmap() -> Column:
    """Aggregate a block's ``time_bin`` values into the bitmap ``seen``. A null bin maps to slot 0."""
    return slot_bitmap_where("true").alias("seen")


def count_rows_in_duplicate_slots() -> Column:
    """Return an aggregate that counts a block's rows that share their ``slot`` with another row."""
    counts = ", ".join(f"count_if(slot = {index})" for index in range(SLOTS_PER_BLOCK))
    return F.expr(
        f"aggregate(array({counts}), 0L, (rows, n) -> rows + if(n > 1, n, 0))"
    )


def build_presence_bitmaps(df: DataFrame) -> DataFrame:
    """Build one bitmap per ``station_id`` and block of ``time_bin``, including null keys."""
    return df.groupBy("station_id", block_start()).agg(seen_slots_bitmap())


def split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on (station, bin) and rows known to be unique.

    Only bitmaps are shuffled. ``df`` is read once to build them and once for each output. An
    occupied slot with an even row count has duplicates. If one extra row per such slot does not
    account for all of a block's rows, some slot has three or more, so the whole block is flagged.
    """
    blocks = df.groupBy("station_id", block_start()).agg(
        seen_slots_bitmap(),
        F.expr(f"bit_xor({_SLOT_MASK_SQL}) AS odd"),
        F.count("*").alias("row_count"),
    )
    duplicate_count = "row_count - bit_count(seen)"
    candidate_slots = f"if({duplicate_count} = bit_count(seen ^ odd), seen ^ odd, seen)"
    keys = explode_bitmaps(blocks.filter(f"{duplicate_count} > 0"), candidate_slots)
    key_hash = {"key_hash": F.xxhash64("station_id", "time_bin")}
    candidates, unique_rows = split_by_bloom_filter(
        df.withColumns(key_hash), keys.withColumns(key_hash), *key_hash
    )
    return candidates.drop(*key_hash), unique_rows.drop(*key_hash)


def explode_bitmaps(bitmaps: DataFrame, bitmap_expr: str = "seen") -> DataFrame:
    """Return one row per bit set in the SQL ``bitmap_expr``, with its ``slot`` and ``time_bin``."""
    return (
        bitmaps.withColumn(
            "slot", F.expr(f"explode(sequence(0, {SLOTS_PER_BLOCK - 1}))")
        )
        .filter(f"bit_get({bitmap_expr}, slot) = 1")
        .withColumn("time_bin", add_duration("block_start", F.expr(f"slot * {BIN}L")))
    )

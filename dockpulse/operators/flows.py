"""Bike rentals, returns and rebalancing inferred from changes in station stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import cumulative_min, with_preceding_aggregates
from dockpulse.algorithms.series import SLICE_KEYS, with_adjacent_values, within_slice
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.functions.conditions import is_issue, is_valid
from dockpulse.operators.readings import reading_series
from dockpulse.storage.workspace import materialize

# Riders rarely change stock by this many bikes in five minutes, so it suggests a rebalancing van.
VAN_JUMP = 8


def stock_changes(raw: DataFrame) -> DataFrame:
    """Return readings with the ``change`` in bikes since the previous bin, if both are valid."""
    stocks = reading_series(raw).withColumn("stock", F.when(is_valid(), F.col("bikes")))
    return with_adjacent_values(stocks, "stock").withColumn(
        "change", F.expr("stock - previous_stock")
    )


def station_hourly_flows(raw: DataFrame) -> DataFrame:
    """Sum bike flows per station and UTC hour, ignoring changes across gaps or invalid readings."""
    return (
        stock_changes(raw)
        .filter("change IS NOT NULL")
        # Each hour falls within one slice, so grouping by both avoids another shuffle.
        .groupBy(*SLICE_KEYS, clock.floor_to("time_bin", HOUR).alias("hour_start_utc"))
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("sum(greatest(change, 0)) AS bikes_in"),
            F.expr("sum(greatest(-change, 0)) AS bikes_out"),
            F.expr("sum(change) AS net_change"),
        )
        .drop("slice")
    )


def rebalancing_visits(raw: DataFrame, min_change: int = VAN_JUMP) -> DataFrame:
    """Detect likely rebalancing visits and the next bin in which the station was empty or full."""
    changes = stock_changes(raw).withColumn("is_issue", is_issue())
    events = changes.withColumn("is_visit", F.abs("change") >= min_change).filter(
        "is_visit OR is_issue"
    )
    # A visit's next issue must be the first event in its slice or immediately follow a visit.
    is_next_issue_candidate = F.lag("is_visit", default=True).over(within_slice())
    candidate_events = materialize(
        events.withColumn("may_be_next", is_next_issue_candidate)
        .filter("is_visit OR may_be_next")
        .select(
            *SLICE_KEYS, "time_bin", "is_visit", "is_issue", "previous_stock", "stock"
        )
    )
    with_next_issue = with_preceding_aggregates(
        candidate_events.withColumn("slice", -F.col("slice")),
        keys=["station_id"],
        order=[F.desc("time_bin")],
        next_issue_bin=cumulative_min(F.when(F.col("is_issue"), F.col("time_bin"))),
    )
    return with_next_issue.filter("is_visit").selectExpr(
        "station_id",
        "time_bin",
        "if(stock > previous_stock, 'drop_off', 'pick_up') AS kind",
        "previous_stock AS bikes_before",
        "stock AS bikes_after",
        "next_issue_bin",
    )


def _daily_stock_ranges(raw: DataFrame, time_zone: str) -> DataFrame:
    """Compute the peak rider-driven stock fall and rise since midnight per station and local date."""
    changes = stock_changes(raw).filter("change IS NOT NULL")
    rider_change = F.when(F.abs("change") < VAN_JUMP, F.col("change")).otherwise(0)
    daily_window = Window.partitionBy("station_id", "local_date").orderBy("time_bin")
    return (
        changes.withColumn("local_date", clock.date_of("time_bin", time_zone))
        .withColumn("drift", F.sum(rider_change).over(daily_window))
        .groupBy(
            "station_id",
            "local_date",
            clock.is_weekend("time_bin", time_zone).alias("is_weekend"),
        )
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("max_by(capacity, time_bin) AS capacity"),
            F.expr("greatest(-min(drift), 0) AS fall"),
            F.expr("greatest(max(drift), 0) AS rise"),
        )
    )


def target_stock_levels(raw: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate each station's overnight rebalancing target for weekdays and weekends.

    ``bikes_needed`` and ``docks_needed`` are the average daily peaks of cumulative net outflow and
    net inflow, excluding rebalancing visits. ``target_bikes`` leaves an equal buffer of bikes and
    docks. Each day is weighted by its observed five-minute ``steps``, whose total is the sample
    size behind the target.
    """
    midpoint_expr = "(capacity * steps + falls - rises) div (2 * steps)"
    return (
        _daily_stock_ranges(raw, time_zone)
        .groupBy("station_id", "is_weekend")
        .agg(
            F.count("*").alias("days"),
            F.sum("steps").alias("steps"),
            F.max_by("capacity", "local_date").alias("capacity"),
            F.expr("sum(fall * steps) AS falls"),
            F.expr("sum(rise * steps) AS rises"),
        )
        .selectExpr(
            "station_id",
            "is_weekend",
            "days",
            "steps",
            "capacity",
            "falls / steps AS bikes_needed",
            "rises / steps AS docks_needed",
            f"greatest(0, least(capacity, {midpoint_expr})) AS target_bikes",
        )
    )

"""Data quality checks for the staging table and the marts.

Each ``check_`` and ``reconcile_`` function returns the violations, so an empty result is a pass.
``run_checks`` evaluates the whole suite and returns only the violation counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import split_duplicate_candidates
from dockpulse.functions.columns import (
    any_of,
    quote_identifier,
    unpivot_columns,
    union_all,
)
from dockpulse.functions.rates import LEVELS
from dockpulse.operators.network import HOURLY_RATES
from dockpulse.operators.stations import STATION_RATES
from dockpulse.schema import STATUSES

WHOLE_ROW = "*"


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for a single table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique_key: Sequence[str] = ()
    rates: Sequence[str] = ()


STAGING_EXPECTATIONS = Expectations(
    not_null=(
        "observed_at",
        "time_bin",
        "station_id",
        "station_name",
        "status",
        "is_empty",
        "is_full",
        "is_closed",
    ),
    accepted_values={"status": STATUSES},
    unique_key=("station_id", "time_bin"),
)
STATION_EXPECTATIONS = Expectations(
    not_null=(
        "station_id",
        "station_name",
        "total_observations",
        "operational_observations",
        "rebalancing_priority_level",
    ),
    unique=("station_id",),
    accepted_values={"rebalancing_priority_level": LEVELS},
    rates=STATION_RATES,
)
HOURLY_EXPECTATIONS = Expectations(
    not_null=(
        "hour_start_utc",
        "hour_start_local",
        "observation_date",
        "observation_hour",
        "weekday_name",
        "time_bins_observed",
        "availability_issue_rate",
    ),
    unique=("hour_start_utc",),
    rates=HOURLY_RATES,
)


def _out_of_range(rate_columns: Sequence[str]) -> str:
    return " OR ".join(
        f"{quote_identifier(rate)} NOT BETWEEN 0 AND 1" for rate in rate_columns
    )


def _union_mart_violations(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union the results for both marts, tagged by ``relation`` and with the key columns first."""
    combined = stations.withColumn("relation", F.lit("stations")).unionByName(
        hourly.withColumn("relation", F.lit("hourly")), allowMissingColumns=True
    )
    keys = [
        name
        for name in ("relation", "station_id", "hour_start_utc")
        if name in combined.columns
    ]
    return combined.select(
        *keys, *[name for name in combined.columns if name not in keys]
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(any_of(F.isnull(column) for column in columns))


def check_unique_key(
    df: DataFrame, keys: Sequence[str] = STAGING_EXPECTATIONS.unique_key
) -> DataFrame:
    """Return duplicate keys with their ``record_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("record_count"))
        .filter("record_count > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``record_count``."""
    return check_unique_key(df.filter(F.isnotnull(column)), [column])


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return non-null values not in ``values``, with their ``record_count`` and ``extra_aggs``."""
    violations = df.filter(~F.col(column).isin(*values))
    return violations.groupBy(column).agg(
        F.count("*").alias("record_count"), *extra_aggs
    )


def check_station_rates(stations: DataFrame) -> DataFrame:
    """Return stations with any rate outside [0, 1]. Null rates pass."""
    return stations.filter(_out_of_range(STATION_RATES)).select(
        "station_id", *STATION_RATES
    )


def check_hourly_rates(hourly: DataFrame) -> DataFrame:
    """Return hours with any rate outside [0, 1]. Null rates pass."""
    return hourly.filter(_out_of_range(HOURLY_RATES)).select(
        "hour_start_utc", *HOURLY_RATES
    )


def null_violations(
    staged: DataFrame, columns: Sequence[str] = STAGING_EXPECTATIONS.not_null
) -> DataFrame:
    """Return one row per null in a required staging column, with keys to trace it to its source."""
    null_flags = unpivot_columns(
        "column_name", "is_null", {name: F.isnull(name) for name in columns}
    )
    return (
        check_not_null(staged, *columns)
        .select(null_flags, "station_id", "time_bin", "observed_at")
        .filter("is_null")
        .drop("is_null")
    )


def status_violations(staged: DataFrame) -> DataFrame:
    """Return each unexpected status with its row count and distinct station count."""
    station_count = F.count_distinct("station_id").alias("stations")
    return check_accepted_values(staged, "status", STATUSES, station_count)


def mart_key_violations(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return duplicate keys in either mart, e.g. from appending instead of rebuilding."""
    return _union_mart_violations(
        check_unique(stations, "station_id"), check_unique(hourly, "hour_start_utc")
    )


def rate_range_violations(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row per mart row and rate outside [0, 1], e.g. a percentage stored as a rate."""

    def unpivot_rates(violations: DataFrame) -> DataFrame:
        key, *rate_columns = violations.columns
        return violations.unpivot(key, rate_columns, "rate_name", "rate_value")

    rates = _union_mart_violations(
        unpivot_rates(check_station_rates(stations)),
        unpivot_rates(check_hourly_rates(hourly)),
    )
    return rates.filter(_out_of_range(["rate_value"]))


def _compare_totals(staging_total: DataFrame, mart_total: DataFrame) -> DataFrame:
    """Combine two scalar aggregates into one row with lenient and strict equality flags."""
    return (
        staging_total.toDF("staging_total")
        .unionByName(mart_total.toDF("mart_total"), allowMissingColumns=True)
        .selectExpr(
            "max(staging_total) AS staging_total", "max(mart_total) AS mart_total"
        )
        .selectExpr(
            "*",
            "(staging_total = mart_total) IS NOT FALSE AS passed",
            "staging_total <=> mart_total AS strict_passed",
        )
    )


def _reconcile_station_totals(staged: DataFrame, stations: DataFrame) -> DataFrame:
    return _compare_totals(
        staged.agg(F.count("*")), stations.agg(F.sum("total_observations"))
    )


def _reconcile_hourly_totals(staged: DataFrame, hourly: DataFrame) -> DataFrame:
    bin_count = staged.agg(F.count_distinct("time_bin"))
    return _compare_totals(bin_count, hourly.agg(F.sum("time_bins_observed")))


def _filter_mismatches(totals: DataFrame, unit: str, strict: bool) -> DataFrame:
    failed = totals.filter("NOT strict_passed" if strict else "NOT passed")
    return failed.selectExpr(
        f"staging_total AS staging_{unit}", f"mart_total AS mart_{unit}"
    )


def reconcile_station_totals(
    staged: DataFrame, stations: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row if the mart's observation total differs from the staging row count.

    An empty mart has a null total and passes unless ``strict`` is set.
    """
    return _filter_mismatches(
        _reconcile_station_totals(staged, stations), "rows", strict
    )


def reconcile_hourly_bins(
    staged: DataFrame, hourly: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row if the mart's bin total differs from staging's distinct non-null bin count.

    An empty mart has a null total and passes unless ``strict`` is set.
    """
    return _filter_mismatches(
        _reconcile_hourly_totals(staged, hourly), "time_bins", strict
    )


def reconcile_marts(
    staged: DataFrame, stations: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Compare both marts' totals with staging, returning lenient and strict pass flags."""
    return _union_mart_violations(
        _reconcile_station_totals(staged, stations),
        _reconcile_hourly_totals(staged, hourly),
    )


def _aggregate_check_results(
    df: DataFrame, failure_exprs: Mapping[tuple[str, str, str], str]
) -> DataFrame:
    """Return one row per SQL aggregate in ``failure_exprs``, keyed by relation, kind and subject."""
    result_structs = ", ".join(
        f"struct('{relation}' AS relation, '{kind}' AS kind, '{subject}' AS subject,"
        f" bigint(zeroifnull({count_expr})) AS failures)"
        for (relation, kind, subject), count_expr in failure_exprs.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )


def _accepted_values_checks(
    expectations: Expectations, relation: str
) -> dict[tuple[str, str, str], str]:
    return {
        (relation, "accepted_values", name): (
            f"count(DISTINCT {name}) FILTER (WHERE {name} NOT IN {values})"
        )
        for name, values in expectations.accepted_values.items()
    }


def _run_mart_checks(
    mart: DataFrame, expectations: Expectations, relation: str
) -> DataFrame:
    """Run all single-table checks on a mart in one pass."""
    [key] = expectations.unique
    row_checks = {
        ("not_null", name): f"{name} IS NULL" for name in expectations.not_null
    }
    row_checks["rate_range", WHOLE_ROW] = _out_of_range(expectations.rates)
    row_checks["unique", key] = f"copy = 2 AND {key} IS NOT NULL"
    failure_exprs = {
        (relation, *check): f"count_if({predicate})"
        for check, predicate in row_checks.items()
    }
    numbered = mart.withColumn(
        "copy", F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return _aggregate_check_results(
        numbered, failure_exprs | _accepted_values_checks(expectations, relation)
    )


def _run_staging_checks(
    staged: DataFrame, stations: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Check staging nulls, statuses and both marts' totals from one summary by bin and status."""
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS null_{name}")
        for name in STAGING_EXPECTATIONS.not_null
    ]
    summary = staged.groupBy("time_bin", *STAGING_EXPECTATIONS.accepted_values).agg(
        F.count("*").alias("row_count"), *null_counts
    )
    for totals in (
        stations.select("total_observations"),
        hourly.select("time_bins_observed"),
    ):
        summary = summary.unionByName(totals, allowMissingColumns=True)
    return _aggregate_check_results(
        summary,
        {
            **{
                ("staging", "not_null", name): f"sum(null_{name})"
                for name in STAGING_EXPECTATIONS.not_null
            },
            **_accepted_values_checks(STAGING_EXPECTATIONS, "staging"),
            (
                "stations",
                "totals",
                WHOLE_ROW,
            ): "int(sum(row_count) != sum(total_observations))",
            ("hourly", "totals", WHOLE_ROW): (
                "int(count(DISTINCT time_bin) != sum(time_bins_observed))"
            ),
        },
    )


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Run ``check_unique_key`` on station and bin, prefiltering to avoid shuffling every key."""
    duplicate_candidates, _ = split_duplicate_candidates(staged)
    return check_unique_key(duplicate_candidates)


def run_checks(staged: DataFrame, stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Run all 29 checks in three staging scans, returning one row each. Does not fail fast."""
    results = [
        _run_staging_checks(staged, stations, hourly),
        _aggregate_check_results(
            repeated_keys(staged), {("staging", "unique_key", WHOLE_ROW): "count(*)"}
        ),
        _run_mart_checks(stations, STATION_EXPECTATIONS, "stations"),
        _run_mart_checks(hourly, HOURLY_EXPECTATIONS, "hourly"),
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)

"""Station outage analysis: episode detection, durations and state transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.quantiles import histograms, quantile
from dockpulse.algorithms.series import SLICE_KEYS, find_runs, with_adjacent_values
from dockpulse.functions.clock import BIN_MINUTES
from dockpulse.functions.conditions import ISSUE_STATES, STATES, is_valid, station_state
from dockpulse.operators.readings import reading_series


def _select_states(series: DataFrame) -> DataFrame:
    return series.select(*SLICE_KEYS, "time_bin", station_state().alias("state"))


def state_runs(series: DataFrame, states: Sequence[str]) -> DataFrame:
    """Find consecutive runs of each of ``states`` in a ``reading_series``; see ``find_runs``."""
    return find_runs(_select_states(series), "state", F.col("state").isin(*states))


def outage_episodes(
    raw: DataFrame, states: Sequence[str] = (*ISSUE_STATES, "closed")
) -> DataFrame:
    """Return each contiguous episode in one of ``states``, with the state that followed it.

    Each reading covers five minutes. A missing bin ends an episode and leaves ``next_state`` null.
    """
    minutes = (F.col("readings") * BIN_MINUTES).alias("minutes")
    return state_runs(reading_series(raw), states).select(
        "station_id", "first_bin", "last_bin", "state", minutes, "next_state"
    )


def outage_durations(raw: DataFrame) -> DataFrame:
    """Compute duration statistics for each station's empty and full episodes."""
    episodes = outage_episodes(raw, ISSUE_STATES)
    return histograms(episodes, ["station_id", "state"], "minutes").agg(
        F.expr("sum(frequency) AS episodes"),
        F.expr("sum(minutes * frequency) AS total_minutes"),
        quantile("minutes", 50).alias("median_minutes"),
        quantile("minutes", 90).alias("p90_minutes"),
        F.max("minutes").alias("longest_minutes"),
    )


def outage_survival_curve(raw: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for the durations of empty and full episodes.

    An episode ended by a gap, a closure or an invalid reading is right-censored: its observed
    duration is a lower bound. The window runs over distinct durations, and ``n`` readings can
    produce at most ``sqrt(2n)`` of them.
    """
    is_uncensored = F.col("next_state").isin("normal", *ISSUE_STATES)
    duration_counts = (
        outage_episodes(raw, ISSUE_STATES)
        .groupBy("state", "minutes")
        .agg(F.count("*").alias("spells"), F.count_if(is_uncensored).alias("ended"))
    )
    state_window = Window.partitionBy("state")
    at_risk = F.sum("spells").over(state_window.orderBy(F.desc("minutes")))
    return duration_counts.withColumn("at_risk", at_risk).select(
        "state",
        "minutes",
        "at_risk",
        "ended",
        F.expr("spells - ended AS censored"),
        F.product(F.expr("1 - ended / at_risk"))
        .over(state_window.orderBy("minutes"))
        .alias("survival"),
    )


def frozen_counters(raw: DataFrame, min_readings: int = 72) -> DataFrame:
    """Find runs of at least ``min_readings`` (six hours by default) with unchanged bike counts.

    Empty and full stations are excluded because their counts can legitimately stay constant.
    """
    is_partially_full = is_valid() & F.expr("bikes > 0 AND bikes < capacity")
    counts = F.when(is_partially_full, F.struct("bikes", "mechanical", "ebike")).alias(
        "counts"
    )
    series = reading_series(raw).select(*SLICE_KEYS, "time_bin", counts)
    runs = find_runs(series, "counts", wanted=F.isnotnull("counts"))
    return runs.filter(F.col("readings") >= min_readings).select(
        "station_id", "first_bin", "last_bin", "readings", "counts.bikes"
    )


def _n_step_probability(target_state: str, steps: int) -> Column:
    """Return the n-step transition probability to ``target_state`` from each state in ``chain``."""

    def apply_transition(target_probs: Column, _: Column) -> Column:
        def compute_probability(origin: Column) -> Column:
            path_probs = F.zip_with(
                "chain",
                target_probs,
                lambda dest, prob: origin.chances[dest.number] * prob,
            )
            return F.aggregate(path_probs, F.lit(0.0), lambda acc, prob: acc + prob)

        return F.transform("chain", compute_probability)

    initial_probs = F.transform(
        "chain", lambda origin: (origin.state == target_state).cast("double")
    )
    return F.aggregate(F.array_repeat(F.lit(0), steps), initial_probs, apply_transition)


def state_outlook(raw: DataFrame, steps: int = 12) -> DataFrame:
    """Estimate the probability of being empty or full after ``steps`` bins, per station and state.

    Each station is modelled as a Markov chain, with transition probabilities estimated from its
    consecutive readings. A state with no observed outgoing transitions is treated as absorbing.
    """
    transition_probs = [
        F.expr(
            f"coalesce(try_divide(count_if(next_state = '{to_state}'), count(next_state)),"
            f" if(state = '{to_state}', 1D, 0D))"
        )
        for to_state in STATES
    ]
    transitions = (
        with_adjacent_values(_select_states(reading_series(raw)), "state")
        .groupBy("station_id", "state")
        .agg(
            F.count("next_state").alias("transitions"),
            F.array(*transition_probs).alias("chances"),
        )
        .withColumn(
            "number", F.expr(f"CAST(array_position(array{STATES}, state) - 1 AS INT)")
        )
    )
    # The collected array has one entry per state observed at the station, so at most five.
    chain = F.sort_array(
        F.collect_list(F.struct("number", "state", "transitions", "chances"))
    )
    forecast = F.arrays_zip(
        F.col("chain.state").alias("state"),
        F.col("chain.transitions").alias("transitions"),
        *[
            _n_step_probability(state, steps).alias(f"p_{state}")
            for state in ISSUE_STATES
        ],
    )
    station_chains = transitions.groupBy("station_id").agg(chain.alias("chain"))
    return station_chains.select("station_id", F.inline(forecast))

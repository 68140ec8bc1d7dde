"""Each manager's probability of finishing first or last in their league, by resampling their past scores.

Random draws are seeded from the manager key, so a league can be split across any number of tasks
and the results do not depend on the partitioning.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    max_by,
    size,
    sort_array,
    when,
    xxhash64,
)

from touchline.analytics.basics import deduplicate_scores
from touchline.functions.arrays import array_sum
from touchline.functions.numbers import or_zero
from touchline.operators.joins import join_summary
from touchline.operators.sizing import dispatch_by_group_size
from touchline.rules import GAMEWEEKS, LEAGUE_KEY, LEAGUE_WEEK_KEY, MANAGER_KEY
from touchline.runtime import materialize

# Keeps the standard error of each probability below 0.003.
NUM_TRIALS = 2**15
# Simulating one manager's trials costs about as much as sorting this many ordinary rows.
ROWS_PER_MANAGER = 20
_MAX_OUTCOMES = 2**16
_SIGN_BY_CHANCE_COLUMN = {"title_chance": 1, "last_chance": -1}


def _simulate_final_totals(manager: dict) -> np.ndarray:
    """Simulate the manager's final total in each trial, adding fractional jitter to break ties at random.

    Score sums are precomputed, up to ``_MAX_OUTCOMES`` outcomes, so one draw can cover several gameweeks.
    """
    rng = np.random.default_rng(manager["seed"] % 2**64)
    scores = np.array(manager["scores"], float)
    totals = manager["total_points"] + rng.random(NUM_TRIALS)
    weeks_left = manager["gameweeks_left"]
    score_sums = [scores]
    while (
        len(score_sums) < weeks_left
        and len(score_sums[-1]) * len(scores) <= _MAX_OUTCOMES
    ):
        score_sums.append(np.add.outer(score_sums[-1], scores).ravel())
    while weeks := min(weeks_left, len(score_sums)):
        totals += rng.choice(score_sums[weeks - 1], NUM_TRIALS)
        weeks_left -= weeks
    return totals


def _find_trial_extremes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield, per league and sign, each trial's maximum signed total and the entry that scored it.

    Sign 1 selects first place and sign -1 selects last place.
    """
    signs = np.array(list(_SIGN_BY_CHANCE_COLUMN.values()))
    for league_id, managers in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("league_id")
    ):
        best_totals, best_entries = np.full(
            (len(signs), NUM_TRIALS), -np.inf
        ), np.zeros((len(signs), NUM_TRIALS), np.int64)
        for manager in managers:
            signed_totals = np.outer(signs, _simulate_final_totals(manager))
            best_entries[signed_totals > best_totals] = manager["entry"]
            np.maximum(best_totals, signed_totals, out=best_totals)
        yield from (
            (league_id, *extreme) for extreme in zip(signs, best_totals, best_entries)
        )


def _build_record_batch(
    league_id: int, sign: int, entries: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    keys = {
        "league_id": np.full(len(entries), league_id),
        "sign": np.full(len(entries), sign),
    }
    return pa.record_batch({**keys, "entry": entries, **extra_columns})


def _repartition_managers(managers: DataFrame, keys: list[str]) -> DataFrame:
    num_partitions = int(managers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return managers.repartition(num_partitions, *keys).sortWithinPartitions(*LEAGUE_KEY)


def _count_wins_in_one_task(managers: DataFrame) -> DataFrame:
    def count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for league_id, sign, _, best_entries in _find_trial_extremes(batches):
            entries, win_counts = np.unique(best_entries, return_counts=True)
            yield _build_record_batch(league_id, sign, entries, trials=win_counts)

    return _repartition_managers(managers, LEAGUE_KEY).mapInArrow(
        count_wins, "league_id long, sign long, entry long, trials long"
    )


def _count_wins_across_tasks(managers: DataFrame) -> DataFrame:
    def find_partition_winners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for league_id, sign, best_totals, best_entries in _find_trial_extremes(batches):
            yield _build_record_batch(
                league_id,
                sign,
                best_entries,
                trial=np.arange(NUM_TRIALS),
                total=best_totals,
            )

    schema = "league_id long, sign long, entry long, trial long, total double"
    by_trial = (
        _repartition_managers(managers, MANAGER_KEY)
        .mapInArrow(find_partition_winners, schema)
        .groupBy(*LEAGUE_KEY, "sign", "trial")
    )
    winners = by_trial.agg(max_by("entry", "total").alias("entry"))
    return winners.groupBy(*MANAGER_KEY, "sign").agg(count("*").alias("trials"))


def project_season(history: DataFrame) -> DataFrame:
    """Compute each manager's expected final total and their probabilities of finishing first and last.

    Each remaining gameweek is sampled with replacement from the manager's own scores. Gameweeks in
    which the whole league scored 0 are excluded, and ties are broken uniformly at random.
    """
    played_weeks = history.where(col("points") != 0).select(*LEAGUE_WEEK_KEY).distinct()
    by_manager = join_summary(
        deduplicate_scores(history), played_weeks, LEAGUE_WEEK_KEY, "left_semi"
    ).groupBy(*MANAGER_KEY)
    managers = materialize(
        by_manager.agg(
            max_by("total_points", "event").alias("total_points"),
            greatest(GAMEWEEKS - F.max("event"), lit(0)).alias("gameweeks_left"),
            sort_array(collect_list("points")).alias("scores"),
            xxhash64(*MANAGER_KEY).alias("seed"),
        )
    )
    win_counts = dispatch_by_group_size(
        managers,
        LEAGUE_KEY,
        _count_wins_in_one_task,
        _count_wins_across_tasks,
        row_weight=ROWS_PER_MANAGER,
    )
    trial_sums = [
        F.sum(when(col("sign") == sign, col("trials"))).alias(name)
        for name, sign in _SIGN_BY_CHANCE_COLUMN.items()
    ]
    expected_total = col("total_points") + col("gameweeks_left") * array_sum(
        "scores"
    ) / size("scores")
    return managers.join(
        win_counts.groupBy(*MANAGER_KEY).agg(*trial_sums), MANAGER_KEY, "left"
    ).select(
        *MANAGER_KEY,
        "total_points",
        "gameweeks_left",
        expected_total.alias("expected_total"),
        *[(or_zero(name) / NUM_TRIALS).alias(name) for name in _SIGN_BY_CHANCE_COLUMN],
    )

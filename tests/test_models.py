"""Model tests: brute-force comparisons, holdout accuracy and checks for leakage of future data."""

from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from touchline.models import forecasts, recommendations, styles, title_race, waivers
from touchline.plans import managers, players, predictions
from touchline.plans.common_sql import SCORES, TRANSACTIONS
from touchline.plans.players_sql import EXACT_PLAYER_OWNERS
from touchline.rules import MANAGER_KEY
from touchline.sources.tables import Tables


def query(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def overwrite_from_gameweek(df, gameweek: int, **overrides):
    """Return ``df`` with the given columns overwritten from ``gameweek`` onward."""
    return df.withColumns(
        {
            name: when(col("event") >= gameweek, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_elo_ratings_match_reference_implementation(either, awkward):
    scores = query(awkward, f"FROM {SCORES}")
    history = defaultdict(lambda: [1500.0])
    for (league_id, _), week in scores.groupby(["league_id", "event"]):
        prior_ratings = {entry: history[league_id, entry][-1] for entry in week.entry}
        if len(week) > 1 and week.points.any():
            for entry, points in zip(week.entry, week.points):
                opponents = week[week.entry != entry]
                actual = (
                    (opponents.points < points) + (opponents.points == points) / 2
                ).mean()
                expected = 1 / (
                    1
                    + 10
                    ** (
                        (
                            np.mean(
                                [
                                    prior_ratings[opponent]
                                    for opponent in opponents.entry
                                ]
                            )
                            - prior_ratings[entry]
                        )
                        / 400
                    )
                )
                history[league_id, entry].append(
                    prior_ratings[entry] + 32 * (actual - expected)
                )
    assert collect_sorted_rows(predictions.manager_ratings(either, awkward)) == [
        (
            *manager,
            pytest.approx(ratings[-1], abs=1e-9),
            pytest.approx(max(ratings), abs=1e-9),
            len(ratings) - 1,
        )
        for manager, ratings in sorted(history.items())
    ]


@pytest.mark.parametrize("folder", ["awkward", "medium_season"])
def test_demand_scores_converge_to_pagerank_fixed_point(spark, request, folder):
    source = request.getfixturevalue(folder)
    edges = query(
        source, f"FROM {TRANSACTIONS} WHERE result = 'a' AND element_in <> element_out"
    )
    ranked = players.player_demand_rank(spark, source).toPandas().set_index("element")
    assert (
        ranked.signings[ranked.signings > 0].to_dict()
        == edges.element_in.value_counts().to_dict()
    )
    assert (
        ranked.releases[ranked.releases > 0].to_dict()
        == edges.element_out.value_counts().to_dict()
    )
    contributions = (
        edges.element_out.map(ranked.score / ranked.releases)
        .groupby(edges.element_in)
        .sum()
    )
    incoming_mass = contributions.reindex(ranked.index, fill_value=0) + ranked.score[
        ranked.releases == 0
    ].sum() / len(ranked)
    np.testing.assert_allclose(
        ranked.score, 0.15 / len(ranked) + 0.85 * incoming_mass, atol=1e-12
    )


@pytest.mark.parametrize("folder", ["awkward", "medium_season"])
def test_owner_estimates_are_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    results = players.approx_player_owners(spark, source).toPandas(), query(
        source, EXACT_PLAYER_OWNERS
    )
    estimated, exact = (
        result.set_index(["element", "event"]).sort_index() for result in results
    )
    assert estimated.index.equals(exact.index) and (estimated >= 1).all(axis=None)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


@pytest.mark.parametrize("folder", ["awkward", "medium_season"])
def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    scores = query(source, f"FROM {SCORES}")
    estimates = managers.approx_score_quantiles(spark, source).collect()
    assert len(estimates) == scores.event.nunique() + 1
    for row in estimates:
        points = (
            scores.points
            if row.event is None
            else scores.points[scores.event == row.event]
        )
        assert row.scores == len(points)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert value in points.values
            assert (points < value).mean() <= quantile + 0.005 and (
                points <= value
            ).mean() >= quantile - 0.005


def assert_probability_quality(scored: pd.DataFrame, min_auc: float):
    labeled = scored.dropna(subset="accepted").astype({"accepted": bool})
    positives = labeled.accepted.sum()
    negatives = (~labeled.accepted).sum()
    auc = (
        labeled.probability.rank()[labeled.accepted].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert len(labeled) > 1000 and auc > min_auc
    assert abs(labeled.probability.mean() - labeled.accepted.mean()) < 0.03


def test_waiver_probabilities_stay_accurate_when_divisions_share_league_id(
    spark, medium_season
):
    merged_league_id = when(col("league_id") < 1070, 1).otherwise(col("league_id"))
    transactions_df = Tables(spark, medium_season).league_transactions.withColumn(
        "league_id", merged_league_id
    )
    assert_probability_quality(waivers.score_claims(transactions_df).toPandas(), 0.9)


def test_waiver_probabilities_separate_outcomes_without_label_leakage(
    spark, medium_season
):
    transactions_df = Tables(spark, medium_season).league_transactions
    scored = waivers.score_claims(transactions_df).toArrow()
    assert_probability_quality(scored.to_pandas(), 0.95)
    perturbed_df = waivers.score_claims(
        overwrite_from_gameweek(transactions_df, 17, result="do")
    )
    assert_same_rows(perturbed_df.drop("accepted"), scored.drop("accepted"))


def test_match_forecasts_beat_mean_baseline_without_leakage(spark, medium_season):
    tables = Tables(spark, medium_season)
    forecast_df = predictions.player_points_forecast(spark, medium_season)
    holdout = forecast_df.toPandas()
    baseline_mean = query(
        medium_season, "SELECT avg(total_points) FROM player_history WHERE event <= 16"
    ).iloc[0, 0]
    assert set(holdout.event) == {17, 18, 19, 20}
    assert rmse(holdout.predicted_points, holdout.actual_points) < 0.93 * rmse(
        baseline_mean, holdout.actual_points
    )
    perturbed_df = forecasts.forecast_matches(
        overwrite_from_gameweek(tables.player_history, 18, total_points=99, minutes=0),
        overwrite_from_gameweek(tables.manager_picks, 18, element=30),
        overwrite_from_gameweek(tables.league_transactions, 18, element_in=30),
    )
    assert_same_rows(
        *[
            df.where("event <= 18").drop("actual_points")
            for df in (perturbed_df, forecast_df)
        ]
    )


@pytest.mark.parametrize("gameweek", [8, 9, 10])
def test_score_forecasts_capture_lineup_strength(table, gameweek):
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.uniform(1, 9, 60), (11, 60)).tolist()
    lineups = [rng.choice(60, 11, replace=False).tolist() for _ in range(80)]
    scores = np.array(
        [
            [sum(week[element] for element in lineup) for lineup in lineups]
            for week in points
        ]
    )
    squad_keys = [(entry, event) for entry in range(80) for event in range(1, gameweek)]
    pick_rows = [
        (*key, *pick) for key in squad_keys for pick in enumerate(lineups[key[0]], 1)
    ]
    history_rows = [
        (event, element, points[event][element])
        for event in range(1, gameweek)
        for element in range(60)
    ]
    forecast_df = forecasts.forecast_scores(
        table(
            "manager_history",
            "entry event points",
            [(*key, scores.T[key]) for key in squad_keys],
        ),
        table("manager_picks", "entry event slot element", pick_rows),
        table(
            "player_history",
            "event element total_points",
            history_rows,
            id=1,
            minutes=90,
        ),
    )
    predicted = np.array(collect_sorted_rows(forecast_df, "entry", "predicted_points"))[
        :, 1
    ]
    assert rmse(predicted, scores[gameweek]) < 0.85 * rmse(
        scores[1:gameweek].mean(), scores[gameweek]
    )


def test_score_forecasts_account_for_double_gameweek(spark, medium_season):
    tables = Tables(spark, medium_season)
    double_gameweek = query(
        medium_season,
        "SELECT mode(event) FROM fixture_list WHERE event BETWEEN 10 AND 20",
    ).iloc[0, 0]
    input_dfs = tables.manager_history, tables.manager_picks, tables.player_history
    training_dfs = [df.where(f"event < {double_gameweek}") for df in input_dfs]
    scores = query(medium_season, f"FROM {SCORES} WHERE points <> 0")
    holdout = (
        forecasts.forecast_scores(*training_dfs, tables.fixture_list)
        .toPandas()
        .merge(scores, on=[*MANAGER_KEY, "event"])
    )
    baseline_mean = scores.points[scores.event < double_gameweek].mean()
    assert len(holdout) > 300
    assert rmse(holdout.predicted_points, holdout.points) < 0.9 * rmse(
        baseline_mean, holdout.points
    )


def test_title_odds_match_exhaustive_enumeration(either):
    # (league_id, entry) -> (running total, points per gameweek starting at gameweek 33)
    seasons = {
        (1, 1): (100, [0, 10, 20, 30]),
        (1, 2): (110, [0, 0, 30, 30]),
        (1, 3): (80, [0, 10, 30]),
        (1, 4): (140, [0, 5, 5, 5, 5, 5, 5]),
        (1, 5): (140, [0, 0, 0, 0]),
        (2, 1): (7, [1, 2]),
    }
    rows = [
        (*manager_key, *week, total)
        for manager_key, (total, points) in seasons.items()
        for week in enumerate(points, 33)
    ]
    schema = "league_id long, entry long, event int, points long, total_points long"
    odds = collect_sorted_rows(
        title_race.project_season(
            either.createDataFrame([*rows, *rows[:3], (3, 1, 1, 0, 0)], schema)
        )
    )

    rivals = list(seasons.values())[:-1]
    remaining_weeks = [max(6 - len(points), 0) for _, points in rivals]
    final_totals = [
        [total + sum(draws) for draws in product(points[1:], repeat=n)]
        for (total, points), n in zip(rivals, remaining_weeks)
    ]
    outcomes = np.array(list(product(*final_totals)))
    first_last_masks = [
        outcomes == agg_fn(outcomes, axis=1, keepdims=True)
        for agg_fn in (np.max, np.min)
    ]
    probabilities = [
        (mask / mask.sum(axis=1, keepdims=True)).mean(axis=0)
        for mask in first_last_masks
    ]
    np.testing.assert_allclose(
        [row[3:5] for row in odds[:-1]],
        np.transpose([remaining_weeks, outcomes.mean(axis=0)]),
    )
    np.testing.assert_allclose(
        [row[5:] for row in odds[:-1]], np.transpose(probabilities), atol=0.012
    )
    assert odds[-1] == (2, 1, 7, 4, 13.0, 1.0, 1.0)


def test_recommendations_predict_requested_players_without_leakage(
    spark, medium_season
):
    tables = Tables(spark, medium_season)
    recommended = predictions.free_agent_recommendations(spark, medium_season).toArrow()
    requested = query(
        medium_season,
        """SELECT DISTINCT league_id, entry, element
        FROM (SELECT *, element_in AS element FROM league_transactions WHERE event = 20)
        ANTI JOIN (FROM manager_picks WHERE event = 19) USING (league_id, element)""",
    )
    hits = requested.merge(recommended.to_pandas())
    assert (
        hits.groupby(MANAGER_KEY).ngroups
        > 0.35 * requested.groupby(MANAGER_KEY).ngroups
    )
    perturbed_df = recommendations.recommend(
        overwrite_from_gameweek(tables.manager_picks, 20, element=30),
        overwrite_from_gameweek(tables.league_transactions, 20, element_in=30),
        overwrite_from_gameweek(tables.player_history, 20, total_points=99),
        tables.elements.select("id", "element_type"),
        gameweek=20,
    )
    assert_same_rows(perturbed_df, recommended)


@pytest.mark.parametrize("gameweek", [3, 39])
def test_recommends_up_to_five_free_agents_per_manager(spark, awkward, gameweek):
    recommended = predictions.free_agent_recommendations(
        spark, awkward, gameweek
    ).toPandas()
    owned = query(awkward, f"FROM manager_picks WHERE event = {gameweek - 1}")
    player_ids = set(query(awkward, "FROM elements").id)
    assert set(recommended.groupby(MANAGER_KEY).groups) == set(
        owned.groupby(MANAGER_KEY).groups
    )
    for (league_id, _), manager_rows in recommended.groupby(MANAGER_KEY):
        free_agents = player_ids - set(owned.element[owned.league_id == league_id])
        assert sorted(manager_rows.place) == list(
            range(1, min(5, len(free_agents)) + 1)
        )
        assert (
            manager_rows.element.is_unique and set(manager_rows.element) <= free_agents
        )


def test_styles_form_four_compact_clusters(spark, medium_season):
    clustered = predictions.manager_style_clusters(spark, medium_season).toPandas()
    features = clustered[styles.HABIT_FEATURES]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(clustered.cluster).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clustered.cluster).mean() > 0.98
    assert (
        squared_distances[clustered.index, clustered.cluster].sum()
        < 0.45 * (standardized.to_numpy() ** 2).sum()
    )


def test_style_features_ignore_duplicate_rows(spark, awkward):
    expected_sql = f"""
        SELECT league_id, entry, mean_points, count(*) FILTER (kind = 'w') / weeks AS waiver_rate,
            count(*) FILTER (kind = 'f') / weeks AS free_agent_rate,
            coalesce(count(*) FILTER (result = 'a') / nullif(count(result), 0), 0) AS success_share
        FROM (SELECT league_id, entry, avg(points) AS mean_points, count(*) AS weeks FROM {SCORES} GROUP BY ALL)
        LEFT JOIN {TRANSACTIONS} USING (league_id, entry) GROUP BY league_id, entry, mean_points, weeks"""
    assert_same_rows(
        predictions.manager_style_clusters(spark, awkward).drop("cluster"),
        run_sql(awkward, expected_sql),
    )


@pytest.mark.parametrize("different", [1, 2])
def test_identical_features_are_assigned_to_same_cluster(spark, different):
    features_df = spark.createDataFrame(
        [(0.1, float(n % different), 0.0, 0.0) for n in range(6)], styles.HABIT_FEATURES
    )
    assignments = set(
        collect_sorted_rows(
            styles.cluster_styles(features_df), "waiver_rate", "cluster"
        )
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == different


@pytest.mark.parametrize(
    "model",
    [
        predictions.waiver_outcome_model,
        predictions.player_points_forecast,
        predictions.gameweek_score_forecast,
    ],
)
def test_predictions_are_finite_on_edge_case_data(either, awkward, model):
    predicted = model(either, awkward).toPandas().iloc[:, -1]
    assert len(predicted) and np.isfinite(predicted).all()


@pytest.mark.parametrize(
    "model",
    [
        predictions.waiver_outcome_model,
        predictions.player_points_forecast,
        predictions.free_agent_recommendations,
        predictions.manager_style_clusters,
        predictions.title_odds,
        players.player_demand_rank,
    ],
)
def test_models_return_no_rows_for_empty_season(spark, empty_season, model):
    assert model(spark, empty_season).isEmpty()

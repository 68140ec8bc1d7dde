"""Forecasts of player match points and manager gameweek scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last,
    lead,
    lit,
    nullifzero,
    regr_avgx,
    regr_slope,
    struct,
)

from touchline.analytics.basics import deduplicate_picks, deduplicate_scores
from touchline.functions.game import is_starter
from touchline.functions.numbers import or_zero
from touchline.models.features import (
    CROWD_FEATURES,
    FORM_FEATURES,
    compute_player_form,
    count_weekly_claims,
    with_player_features,
)
from touchline.models.linear import fit_linear_regression
from touchline.operators.reshape import get_max_literal
from touchline.operators.sizing import broadcast_if_small
from touchline.rules import MANAGER_KEY, PLAYER_WEEK_KEY, SQUAD_KEY
from touchline.runtime import materialize

HELD_OUT_GAMEWEEKS = 4
LINEUP_FEATURES = ["season_points", "season_minutes", "last_minutes"]


def forecast_matches(
    matches: DataFrame,
    picks: DataFrame,
    transactions: DataFrame,
    held_out_gameweeks: int = HELD_OUT_GAMEWEEKS,
) -> DataFrame:
    """Predict match points for the last ``held_out_gameweeks`` with a model trained on the earlier gameweeks."""
    actuals = matches.select(
        col("id").alias("history_id"),
        *PLAYER_WEEK_KEY,
        col("total_points").alias("actual_points"),
    )
    with_features = with_player_features(
        actuals, matches, picks, count_weekly_claims(transactions)
    )
    examples = materialize(
        with_features.withColumn(
            "is_past",
            col("event") <= get_max_literal(matches, "event") - held_out_gameweeks,
        )
    )
    features = [*FORM_FEATURES, *CROWD_FEATURES]
    prediction = fit_linear_regression(
        examples.where("is_past"), features, "actual_points"
    )
    return examples.where("NOT is_past").select(
        *actuals.columns, prediction.alias("predicted_points")
    )


def _build_manager_week_features(
    history: DataFrame, picks: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each manager's latest lineup form, running mean score and next score as of the end of each gameweek."""
    end_of_week_form = compute_player_form(matches).withColumn(
        "event", col("event") - 1
    )
    lineup_form = (
        deduplicate_picks(picks.where(is_starter()))
        .join(broadcast_if_small(end_of_week_form), PLAYER_WEEK_KEY)
        .groupBy(*SQUAD_KEY)
        .agg(*[avg(name).alias(name) for name in LINEUP_FEATURES])
    )
    manager_window = Window.partitionBy(*MANAGER_KEY).orderBy("event")
    score = nullifzero("points")
    return (
        deduplicate_scores(history)
        .join(lineup_form, SQUAD_KEY, "left")
        .select(
            *SQUAD_KEY,
            score.alias("points"),
            *[
                last(name, ignorenulls=True).over(manager_window).alias(name)
                for name in LINEUP_FEATURES
            ],
            avg(score).over(manager_window).alias("mean_points"),
            lead(score).over(manager_window).alias("next_points"),
            lead("event").over(manager_window).isNull().alias("is_latest"),
        )
    )


def _estimate_schedule_effect(
    manager_weeks: DataFrame, fixtures: DataFrame, next_gameweek: Column
) -> Column:
    """Estimate how the next gameweek's fixture count shifts the mean score, by regression on past gameweeks."""
    fixture_counts = fixtures.groupBy("event").agg(count("*").alias("fixtures"))
    weekly_means = (
        manager_weeks.groupBy("event")
        .agg(avg("points").alias("points"))
        .join(fixture_counts, "event")
    )
    slope, mean_fixtures = weekly_means.agg(
        regr_slope("points", "fixtures"), regr_avgx("points", "fixtures")
    ).first()
    return or_zero(
        (
            fixture_counts.where(col("event") == next_gameweek)
            .select("fixtures")
            .scalar()
            - lit(mean_fixtures)
        )
        * lit(slope)
    )


def forecast_scores(
    history: DataFrame,
    picks: DataFrame,
    matches: DataFrame,
    fixtures: DataFrame | None = None,
) -> DataFrame:
    """Predict each manager's score for the gameweek after the last recorded one.

    Game-wide weekly swings are unpredictable, so the model fits only each manager's deviation from the
    weekly mean, using their latest lineup's form and their own ``mean_points``. The predicted deviation
    is added to the overall mean score. If ``fixtures`` is given, that baseline is adjusted up for a
    double gameweek and down for a blank one. A score of 0 indicates a cancelled gameweek or a stale
    download, and is excluded from both features and labels.
    """
    manager_weeks = materialize(_build_manager_week_features(history, picks, matches))
    features = [*LINEUP_FEATURES, "mean_points"]
    columns_to_center = [*features, "next_points"]
    weekly_means = manager_weeks.groupBy("event").agg(
        struct(*[avg(name).alias(name) for name in columns_to_center]).alias("par")
    )
    centered = manager_weeks.join(materialize(weekly_means), "event").withColumns(
        {
            f"{name}_edge": or_zero(col(name) - col("par")[name])
            for name in columns_to_center
        }
    )
    predicted_deviation = fit_linear_regression(
        centered.dropna(subset="next_points"),
        [f"{name}_edge" for name in features],
        "next_points_edge",
    )
    next_gameweek = get_max_literal(manager_weeks, "event") + 1
    baseline = or_zero(manager_weeks.agg(avg("points")).scalar())
    if fixtures is not None:
        baseline += _estimate_schedule_effect(manager_weeks, fixtures, next_gameweek)
    return centered.where("is_latest").select(
        *MANAGER_KEY,
        next_gameweek.alias("event"),
        or_zero("mean_points").alias("mean_points"),
        (baseline + predicted_deviation).alias("predicted_points"),
    )

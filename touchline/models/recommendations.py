"""Recommend available players for each manager to claim."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from touchline.functions.numbers import or_zero
from touchline.models.features import (
    CROWD_FEATURES,
    FORM_FEATURES,
    count_weekly_claims,
    with_player_features,
)
from touchline.models.linear import fit_poisson_regression
from touchline.operators.dedupe import top_per_group
from touchline.operators.joins import join_summary
from touchline.rules import LEAGUE_KEY, MANAGER_KEY, PLAYER_WEEK_KEY
from touchline.runtime import materialize

NUM_RECOMMENDATIONS = 5
# Weight of the squad's positional need relative to the candidate's own appeal.
NEED_WEIGHT = 0.5


def score_player_appeal(
    picks: DataFrame,
    transactions: DataFrame,
    matches: DataFrame,
    elements: DataFrame,
    gameweek: int,
) -> DataFrame:
    """Score each player's ``appeal`` for ``gameweek`` as the log of their expected claims relative to the average.

    A Poisson regression trained on earlier gameweeks predicts claims from prior form and popularity.
    """
    is_past = col("event") < gameweek
    claims = count_weekly_claims(transactions.where(is_past))
    player_weeks = elements.select(
        col("id").alias("element"),
        "element_type",
        explode(sequence(lit(min(gameweek, 1)), lit(gameweek))).alias("event"),
    )
    demand = try_divide(
        or_zero("claims"), avg(or_zero("claims")).over(Window.partitionBy("event"))
    )
    examples = materialize(
        with_player_features(
            player_weeks, matches.where(is_past), picks.where(is_past), claims
        )
        .join(claims, PLAYER_WEEK_KEY, "left")
        .withColumn("demand", demand)
        # Take square roots: demand rises fastest at low feature values, and the log link would inflate high ones.
        .withColumns({name: sqrt(name) for name in CROWD_FEATURES})
        .withColumn("recent_points", sqrt(greatest("recent_points", lit(0))))
    )
    features = [*FORM_FEATURES, *CROWD_FEATURES]
    appeal = fit_poisson_regression(
        examples.dropna(subset="demand"), features, "demand"
    )
    return examples.where(col("event") == gameweek).select(
        "element", "element_type", appeal.alias("appeal")
    )


def recommend(
    picks: DataFrame,
    transactions: DataFrame,
    matches: DataFrame,
    elements: DataFrame,
    gameweek: int,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the ``top_n`` unowned players for each manager with a squad in the week before ``gameweek``.

    A candidate ranks higher the weaker the manager's weakest player in that position is. This preserves
    the order within a position, so a league's ``top_n`` available players per position always include
    each manager's ``top_n``, which avoids a cross join between managers and all players.
    """
    players = score_player_appeal(picks, transactions, matches, elements, gameweek)
    current_picks = picks.where(col("event") == gameweek - 1)
    ranked_players = sort_array(collect_list(struct(-col("appeal"), "element")))[
        "element"
    ]
    position_rankings = (
        players.groupBy("element_type")
        .agg(ranked_players.alias("ladder"))
        .agg(collect_list("ladder"))
    )
    top_available = transform(
        "ladders",
        lambda ranking: F.slice(array_except(ranking, col("owned")), 1, top_n),
    )
    shortlists = (
        current_picks.groupBy(*LEAGUE_KEY)
        .agg(collect_set("element").alias("owned"))
        .withColumn("ladders", position_rankings.scalar())
        .select(*LEAGUE_KEY, flatten(top_available).alias("shortlist"))
    )
    position_appeal = when(
        col("element_type").isNotNull(), struct("element_type", "appeal")
    )
    managers = (
        current_picks.join(players, "element", "left")
        .groupBy(*MANAGER_KEY, "element_type")
        .agg(F.min("appeal").alias("appeal"))
        .groupBy(*MANAGER_KEY)
        .agg(map_from_entries(collect_list(position_appeal)).alias("weakest"))
    )
    score = col("appeal") - NEED_WEIGHT * or_zero(
        try_element_at("weakest", col("element_type"))
    )
    candidates = (
        join_summary(managers, shortlists, LEAGUE_KEY, "inner")
        .withColumn("element", explode("shortlist"))
        .join(players, "element")
        .select(*MANAGER_KEY, "element", score.alias("merit"))
    )
    recommendations = top_per_group(
        candidates, MANAGER_KEY, [desc("merit"), "element"], top_n, "place"
    )
    return recommendations.select(*MANAGER_KEY, "place", "element")

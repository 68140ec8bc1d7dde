"""Acceptance probability model for waiver claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log2, when

from touchline.analytics.basics import deduplicate_transactions
from touchline.functions.game import is_accepted, is_waiver
from touchline.models.forecasts import HELD_OUT_GAMEWEEKS
from touchline.models.linear import fit_logistic_regression
from touchline.operators.ranking import Total, with_group_columns
from touchline.operators.reshape import get_max_literal
from touchline.rules import LEAGUE_WEEK_KEY, SQUAD_KEY
from touchline.runtime import materialize


def _log2_bucket(count: Column | str) -> Column:
    """Bucket a count on a log2 scale (1, 2, 3 to 4, 5 to 8, ...) to limit the number of distinct feature rows."""
    return ceil(log2(greatest(count, lit(1))))


def _build_claim_features() -> dict[str, Column]:
    """Build the feature expressions by name. None uses a claim's result, which avoids target leakage.

    A claim fails if an earlier one, in id order, added or dropped the same player. In leagues that
    draft in divisions, several claims for one player can succeed; the league's claim count is a
    proxy for this.
    """
    is_first_in = col("id") == col("first_for_in")
    is_first_out = col("id") == col("first_for_out")
    return {
        "preference": _log2_bucket("priority"),
        "competition": _log2_bucket("claims_for_in"),
        "alternatives": _log2_bucket("claims_for_out"),
        "is_first_in": is_first_in,
        "is_first_out": is_first_out,
        "is_first_in_both": is_first_in & is_first_out,
        "league_size_if_behind": when(is_first_in, 0).otherwise(
            _log2_bucket("league_claims")
        ),
    }


def score_claims(
    transactions: DataFrame, held_out_gameweeks: int = HELD_OUT_GAMEWEEKS
) -> DataFrame:
    """Predict the acceptance ``probability`` of each claim in the last ``held_out_gameweeks``.

    The model is trained on earlier claims that have a result.
    """
    waivers = transactions.where(is_waiver())
    claims = deduplicate_transactions(
        waivers, *SQUAD_KEY, "element_in", "element_out", "priority", "result"
    )
    player_in_key = ("element_in",)
    player_out_key = ("entry", "element_out")
    claim_aggregates = [
        Total("league_claims", F.count("*")),
        Total("claims_for_in", F.count("*"), player_in_key),
        Total("first_for_in", F.min("id"), player_in_key),
        Total("claims_for_out", F.count("*"), player_out_key),
        Total("first_for_out", F.min("id"), player_out_key),
    ]
    features = _build_claim_features()
    features_df = with_group_columns(
        claims, LEAGUE_WEEK_KEY, claim_aggregates, sized_by=waivers
    ).select(
        "id",
        *SQUAD_KEY,
        is_accepted().alias("accepted"),
        (col("event") <= get_max_literal(waivers, "event") - held_out_gameweeks).alias(
            "is_past"
        ),
        *[value.alias(name) for name, value in features.items()],
    )
    features_df = materialize(features_df)
    probability = fit_logistic_regression(
        features_df.where("is_past AND accepted IS NOT NULL"),
        list(features),
        "accepted",
    )
    return features_df.where("NOT is_past").select(
        "id", *SQUAD_KEY, "accepted", probability.alias("probability")
    )

"""Live squad scores computed from streams of picks documents and live gameweek documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    inline_outer,
    map_entries,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from touchline.functions.game import is_starter
from touchline.functions.json_text import json_items
from touchline.functions.numbers import sum_or_zero
from touchline.incremental.derived import filter_affected_rows
from touchline.operators.ranking import Rank, with_group_columns
from touchline.operators.reshape import union_by_name
from touchline.rules import LEAGUE_WEEK_KEY, PLAYER_WEEK_KEY, SQUAD_KEY
from touchline.runtime import materialize
from touchline.sources.documents import GAMEWEEK, accepted, is_document_kind
from touchline.sources.schemas import BIGINT, INT, as_struct

_PLAYER_STATS_SCHEMA = (
    "map<string, struct<stats: struct<total_points: bigint, minutes: bigint>>>"
)


def _is_gameweek() -> Column:
    return col("league_id").isNull()


def get_latest_documents(validated_documents: DataFrame) -> DataFrame:
    """Stream the latest ``picks`` per squad and the latest ``players`` per gameweek (null league and entry)."""
    picks = json_items(
        col("body"), "picks", as_struct({"element": BIGINT, "position": INT})
    )
    players = map_entries(
        try_variant_get(try_parse_json("body"), "$.elements", _PLAYER_STATS_SCHEMA)
    )
    payload_columns = when(~is_document_kind(GAMEWEEK), picks).alias("picks"), when(
        is_document_kind(GAMEWEEK), players
    ).alias("players")
    latest = F.max(struct("fetched_at", "file_id", *payload_columns)).alias("newest")
    return (
        accepted(validated_documents)
        .groupBy(*SQUAD_KEY)
        .agg(latest)
        .select(*SQUAD_KEY, "newest.picks", "newest.players")
    )


def score_squads(documents: DataFrame) -> DataFrame:
    """Score squads from the persisted :func:`get_latest_documents` output and rank them per league and gameweek."""
    player_entries = documents.where(_is_gameweek()).select("event", inline("players"))
    player_stats = materialize(
        player_entries.select("event", col("key").alias("element"), "value.stats.*")
    )
    squads = documents.where(~_is_gameweek())
    picks = squads.select(*SQUAD_KEY, inline_outer("picks")).withColumn(
        "element", col("element").cast("string")
    )
    scores = (
        picks.join(player_stats, PLAYER_WEEK_KEY, "left")
        .groupBy(*SQUAD_KEY)
        .agg(
            sum_or_zero(when(is_starter("position"), col("total_points"))).alias(
                "live_points"
            ),
            sum_or_zero(when(~is_starter("position"), col("total_points"))).alias(
                "bench_points"
            ),
            count_if(is_starter("position") & (col("minutes") > 0)).alias(
                "starters_played"
            ),
        )
    )
    return with_group_columns(
        scores,
        LEAGUE_WEEK_KEY,
        [Rank("live_rank", col("live_points"))],
        sized_by=squads,
    )


def rescore(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """Recompute the scores and ranks affected by ``changed``.

    A squad update affects its league's gameweek; a points update affects that gameweek in every league.
    """
    squads = documents.where(~_is_gameweek())
    points_updates = changed.where(_is_gameweek())
    squad_updates = changed.join(
        points_updates.select("event").distinct(), "event", "left_anti"
    )
    affected_squads = filter_affected_rows(
        squads, points_updates, ["event"]
    ), filter_affected_rows(squads, squad_updates, LEAGUE_WEEK_KEY)
    return score_squads(
        union_by_name([documents.where(_is_gameweek()), *affected_squads])
    )

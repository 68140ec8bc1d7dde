"""Reports on the initial draft."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import draft
from touchline.plans.layout import write_processed
from touchline.plans.squads import current_owners
from touchline.sources.output import Output
from touchline.sources.schemas import MANAGER_NAME_COLUMNS
from touchline.sources.tables import Tables


def draft_review(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every draft pick with the player's points, points rank and current owner."""
    tables = Tables(spark, source)
    owners_df = current_owners(spark, source)
    review_df = draft.review_draft(
        tables.draft_choices, tables.elements, tables.league_entries, owners_df
    )
    return write_processed(Output(spark, target), "draft_review", review_df).drop(
        "pick", "overall_pick", *MANAGER_NAME_COLUMNS
    )


def draft_totals_by_manager(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write draft totals (points, ranks and automatic picks) per manager."""
    tables = Tables(spark, source)
    totals_df = draft.totals_by_manager(
        draft.rank_choices(tables.draft_choices, tables.elements)
    )
    return write_processed(Output(spark, target), "draft_totals_by_manager", totals_df)


def draft_totals_by_round(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write draft totals per league and round, to compare how the rounds performed."""
    tables = Tables(spark, source)
    totals_df = draft.totals_by_round(
        draft.rank_choices(tables.draft_choices, tables.elements)
    )
    return write_processed(Output(spark, target), "draft_totals_by_round", totals_df)


def draft_position_value(spark: SparkSession, source: str) -> DataFrame:
    """Compare median draft position with points scored to identify undervalued and overvalued players."""
    tables = Tables(spark, source)
    return draft.position_values(tables.draft_choices, tables.elements)


def replacement_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each draft pick through its chain of transfers to the player now in that squad slot."""
    tables = Tables(spark, source)
    return draft.trace_replacements(tables.draft_choices, tables.league_transactions)

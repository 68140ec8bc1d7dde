"""Map each entry point whose result can be expressed in SQL to its reference query."""

from touchline.plans import (
    audits,
    audits_sql,
    charts,
    charts_sql,
    download,
    download_sql,
    draft,
    draft_sql,
    extract,
    extract_sql,
    files,
    files_sql,
    leaderboards,
    leaderboards_sql,
    live,
    live_sql,
    managers,
    managers_sql,
    merges,
    merges_sql,
    players,
    players_sql,
    season,
    season_sql,
    squads,
    squads_sql,
    tallies,
    tallies_sql,
    transfers,
    transfers_sql,
    views,
    views_sql,
    wrangle,
    wrangle_sql,
)

REFERENCE_SQL = {
    extract.extract_run: extract_sql.EXTRACT_COUNTS,
    extract.extract_all_fields: extract_sql.FIELD_REPORT,
    wrangle.wrangle_run: wrangle_sql.ANALYSIS_CONTROL_TOTALS,
    wrangle.all_measure_totals: wrangle_sql.MEASURE_TOTALS,
    charts.chart_tables_run: charts_sql.CHART_CONTROL_TOTALS,
    charts.player_ownership_timeline: charts_sql.PLAYER_OWNERSHIP_TIMELINE,
    season.season_refresh: season_sql.LANDED_MANAGER_SUMMARY,
    season.csv_handover_run: season_sql.HANDED_OVER_CONTROL_TOTALS,
    download.document_manifest: download_sql.DOCUMENT_MANIFEST,
    download.refetch_backlog: download_sql.REFETCH_BACKLOG,
    download.fetch_api_documents: download_sql.REPLAYED_DOCUMENTS,
    extract.ingest_bootstrap: extract_sql.ELEMENTS,
    extract.ingest_player_history: extract_sql.PLAYER_HISTORY,
    extract.ingest_player_fixtures: extract_sql.PLAYER_FIXTURES,
    extract.ingest_fixtures: extract_sql.FIXTURES,
    extract.ingest_league_entries: extract_sql.LEAGUE_ENTRIES,
    extract.ingest_transactions: extract_sql.LEAGUE_TRANSACTIONS,
    extract.ingest_ownership_status: extract_sql.OWNERSHIP_STATUS,
    extract.ingest_draft_choices: extract_sql.DRAFT_CHOICES,
    extract.ingest_manager_history: extract_sql.MANAGER_HISTORY,
    extract.ingest_manager_entries: extract_sql.MANAGER_ENTRIES,
    extract.ingest_picks: extract_sql.MANAGER_PICKS,
    extract.ingest_auto_subs: extract_sql.AUTO_SUBS,
    extract.ingest_league: extract_sql.LEAGUE_EXTRACT_COUNTS,
    extract.ingest_players: extract_sql.PLAYER_EXTRACT_COUNTS,
    extract.ingest_managers: extract_sql.MANAGER_EXTRACT_COUNTS,
    files.json_shape_check: files_sql.SHAPE_VERDICTS,
    files.json_unpack_tables: files_sql.UNPACKED_TABLES,
    files.tagged_fetches: files_sql.TAGGED_FETCHES,
    files.export_members: files_sql.EXPORTED_MEMBERS,
    files.export_trades: files_sql.EXPORTED_TRADES,
    players.annotated_players: players_sql.ANNOTATED_PLAYERS,
    players.player_totals: players_sql.PLAYER_TOTALS,
    players.player_ownership_rates: players_sql.PLAYER_OWNERSHIP_RATES,
    players.frequent_player_pairs: players_sql.FREQUENT_PLAYER_PAIRS,
    squads.bench_points: squads_sql.BENCH_POINTS,
    squads.squad_totals: squads_sql.SQUAD_TOTALS,
    squads.auto_sub_gains: squads_sql.AUTO_SUB_GAINS,
    squads.squad_fixture_outlook: squads_sql.FIXTURE_OUTLOOK,
    squads.best_lineup: squads_sql.BEST_LINEUP,
    squads.best_free_agent_lineup: squads_sql.BEST_FREE_AGENT_LINEUP,
    squads.lineup_efficiency: squads_sql.LINEUP_EFFICIENCY,
    squads.position_ranks: squads_sql.POSITION_RANKS,
    squads.ownership_history: squads_sql.OWNERSHIP_HISTORY,
    squads.annotated_history: squads_sql.ANNOTATED_HISTORY,
    squads.current_owners: squads_sql.CURRENT_OWNERS,
    squads.ownership_spells: squads_sql.OWNERSHIP_SPELLS,
    squads.points_by_origin: squads_sql.POINTS_BY_ORIGIN,
    squads.ownership_snapshot_changes: squads_sql.OWNERSHIP_SNAPSHOT_CHANGES,
    transfers.transfer_log: transfers_sql.TRANSFER_LOG,
    transfers.transfer_success: transfers_sql.TRANSFER_SUCCESS,
    transfers.waiver_summary: transfers_sql.WAIVER_SUMMARY,
    transfers.contested_waivers: transfers_sql.CONTESTED_WAIVERS,
    transfers.transfer_regret: transfers_sql.TRANSFER_REGRET,
    managers.manager_summary: managers_sql.MANAGER_SUMMARY,
    managers.manager_statistics: managers_sql.MANAGER_STATISTICS,
    managers.league_standings: managers_sql.LEAGUE_STANDINGS,
    managers.all_play_record: managers_sql.ALL_PLAY_RECORD,
    managers.game_wide_ranks: managers_sql.GAME_WIDE_RANKS,
    draft.draft_review: draft_sql.DRAFT_REVIEW,
    draft.draft_totals_by_manager: draft_sql.DRAFT_TOTALS_BY_MANAGER,
    draft.draft_totals_by_round: draft_sql.DRAFT_TOTALS_BY_ROUND,
    draft.draft_position_value: draft_sql.DRAFT_POSITION_VALUE,
    draft.replacement_chains: draft_sql.REPLACEMENT_CHAINS,
    charts.manager_heatmap: charts_sql.MANAGER_HEATMAP,
    charts.points_race: charts_sql.POINTS_RACE,
    charts.rank_race: charts_sql.RANK_RACE,
    charts.summary_line_charts: charts_sql.SUMMARY_LINES,
    charts.score_distribution: charts_sql.SCORE_DISTRIBUTION,
    audits.manager_score_reconciliation: audits_sql.MANAGER_SCORE_RECONCILIATION,
    audits.player_points_reconciliation: audits_sql.PLAYER_POINTS_RECONCILIATION,
    audits.zero_gameweeks: audits_sql.ZERO_GAMEWEEKS,
    audits.squad_validation: audits_sql.FAULTY_SQUADS,
    audits.orphan_key_audit: audits_sql.ORPHAN_KEYS,
    audits.squad_replay_audit: audits_sql.SQUAD_REPLAY_DIFFERENCES,
    merges.manager_history_upsert: merges_sql.MERGED_SCORES,
    merges.transactions_merge: merges_sql.MERGED_TRANSACTIONS,
    merges.squad_replace_merge: merges_sql.MERGED_SQUADS,
    merges.manager_summary_refresh: merges_sql.REFRESHED_SUMMARY,
    live.stream_picks_ingest: live_sql.SQUAD_OVERVIEW,
    live.stream_standings: live_sql.STANDINGS,
    live.stream_bench_points: live_sql.SEASON_BENCH_TOTALS,
    live.stream_squad_changes: live_sql.SQUAD_CHANGES,
    live.stream_transfer_success: live_sql.SEASON_TRANSFER_COUNTS,
    live.stream_waiver_demand: live_sql.WAIVER_DEMAND,
    live.stream_transfer_sessions: live_sql.TRANSFER_SESSIONS,
    live.stream_signing_usage: live_sql.SIGNING_USAGE,
    live.stream_live_scores: live_sql.LIVE_SCORES,
    views.draft_board: views_sql.DRAFT_BOARD,
    views.member_names: views_sql.MEMBER_NAMES,
    views.picks_without_captaincy: views_sql.PICKS_WITHOUT_CAPTAINCY,
    views.unsuccessful_waivers: views_sql.UNSUCCESSFUL_WAIVERS,
    views.completed_swaps: views_sql.COMPLETED_SWAPS,
    views.flagged_starters: views_sql.FLAGGED_STARTERS,
    views.acquisitions: views_sql.ACQUISITIONS,
    views.reported_scores: views_sql.REPORTED_SCORES,
    views.latest_squads: views_sql.LATEST_SQUADS,
    views.choices_with_clubs: views_sql.CHOICES_WITH_CLUBS,
    views.picked_matches: views_sql.PICKED_MATCHES,
    charts.listed_scores: charts_sql.LISTED_SCORES,
    views.named_swaps: views_sql.NAMED_SWAPS,
    views.scores_with_transfers: views_sql.SCORES_WITH_TRANSFERS,
    views.idle_managers: views_sql.IDLE_MANAGERS,
    views.scores_from_zero: views_sql.SCORES_FROM_ZERO,
    views.whole_squad_points: views_sql.WHOLE_SQUAD_POINTS,
    views.bench_ratios: views_sql.BENCH_RATIOS,
    views.transaction_outcomes: views_sql.TRANSACTION_OUTCOMES,
    views.labelled_bench: views_sql.LABELLED_BENCH,
    views.league_names: views_sql.LEAGUE_NAMES,
    views.league_rosters: views_sql.LEAGUE_ROSTERS,
    views.substitution_order: views_sql.SUBSTITUTION_ORDER,
    tallies.transaction_profile: tallies_sql.TRANSACTION_PROFILE,
    tallies.league_week_points: tallies_sql.LEAGUE_WEEK_POINTS,
    tallies.personal_bests: tallies_sql.PERSONAL_BESTS,
    tallies.weekly_lows: tallies_sql.WEEKLY_LOWS,
    tallies.transaction_completeness: tallies_sql.TRANSACTION_COMPLETENESS,
    tallies.league_mean_scores: tallies_sql.LEAGUE_MEAN_SCORES,
    tallies.weekly_medians: tallies_sql.WEEKLY_MEDIANS,
    tallies.transfer_variety: tallies_sql.TRANSFER_VARIETY,
    tallies.score_volatility: tallies_sql.SCORE_VOLATILITY,
    tallies.auto_pick_counts: tallies_sql.AUTO_PICK_COUNTS,
    tallies.trading_gameweeks: tallies_sql.TRADING_GAMEWEEKS,
    tallies.game_records: tallies_sql.GAME_RECORDS,
    tallies.first_signings: tallies_sql.FIRST_SIGNINGS,
    tallies.weekly_results: tallies_sql.WEEKLY_RESULTS,
    tallies.total_points_grid: tallies_sql.TOTAL_POINTS_GRID,
    tallies.weekly_score_histograms: tallies_sql.WEEKLY_SCORE_HISTOGRAMS,
    tallies.activity_grid: tallies_sql.ACTIVITY_GRID,
    tallies.success_by_player: tallies_sql.SUCCESS_BY_PLAYER,
    tallies.waiver_acceptance: tallies_sql.WAIVER_ACCEPTANCE,
    tallies.typical_scores: tallies_sql.TYPICAL_SCORES,
    tallies.opening_choices: tallies_sql.OPENING_CHOICES,
    leaderboards.scores_best_first: leaderboards_sql.SCORES_BEST_FIRST,
    leaderboards.weekly_places: leaderboards_sql.WEEKLY_PLACES,
    leaderboards.whole_weekly_places: leaderboards_sql.WHOLE_WEEKLY_PLACES,
    leaderboards.transfer_activity_ranks: leaderboards_sql.TRANSFER_ACTIVITY_RANKS,
    leaderboards.personal_week_ranks: leaderboards_sql.PERSONAL_WEEK_RANKS,
    leaderboards.lineup_core: leaderboards_sql.LINEUP_CORE,
    leaderboards.lineup_contenders: leaderboards_sql.LINEUP_CONTENDERS,
    leaderboards.lineup_places: leaderboards_sql.LINEUP_PLACES,
}

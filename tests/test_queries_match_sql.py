"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the odd-rows copy (nulls, repeated rows and
repeated keys), so the null handling, tie rules and duplicate collapsing are
exercised as well as the arithmetic.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, data_dir, duck
from liftboard.plans import analysis_sql as AQ
from liftboard.plans import feed_jobs as FJ
from liftboard.plans import feed_sql as FQ
from liftboard.plans import identity_sql as IdQ
from liftboard.plans import inference_jobs as IJ
from liftboard.plans import inference_sql as IQ
from liftboard.plans import leaderboard_jobs as J
from liftboard.plans import sensitivity_jobs as SJ
from liftboard.plans import sensitivity_sql as SQ
from liftboard.plans import store_jobs as ST

CASES = {
    "typed_weekly_scan": (J.typed_weekly_scan, AQ.TYPED_WEEKLY_SCAN_SQL),
    "league_season_baseline": (J.league_season_baseline, AQ.LEAGUE_SEASON_BASELINE_SQL),
    "primary_passers": (J.primary_passers, AQ.PRIMARY_PASSERS_SQL),
    "attributed_receiver_weeks": (J.attributed_receiver_weeks, AQ.ATTRIBUTED_RECEIVER_WEEKS_SQL),
    "receiver_stints": (J.receiver_stints, AQ.RECEIVER_STINTS_SQL),
    "qualifying_stints": (J.qualifying_stints, AQ.QUALIFYING_STINTS_SQL),
    "multi_passer_cohort": (J.multi_passer_cohort, AQ.MULTI_PASSER_COHORT_SQL),
    "receiver_career_extremes": (J.receiver_career_extremes, AQ.RECEIVER_CAREER_EXTREMES_SQL),
    "flagged_cohort": (J.flagged_cohort, AQ.FLAGGED_COHORT_SQL),
    "passer_career_starts": (J.passer_career_starts, AQ.PASSER_CAREER_STARTS_SQL),
    "receiver_exposure": (J.receiver_exposure, AQ.RECEIVER_EXPOSURE_SQL),
    "receiver_pair_breakdown": (J.receiver_pair_breakdown, AQ.RECEIVER_PAIR_BREAKDOWN_SQL),
    "passer_totals": (J.passer_totals, AQ.PASSER_TOTALS_SQL),
    "passer_scores_unfiltered": (J.passer_scores_unfiltered, AQ.PASSER_SCORES_UNFILTERED_SQL),
    "passer_lift_leaderboard": (J.passer_lift_leaderboard, AQ.PASSER_LIFT_LEADERBOARD_SQL),
    "ranked_leaderboard": (J.ranked_leaderboard, AQ.RANKED_LEADERBOARD_SQL),
    "leaderboard_excerpt": (J.leaderboard_excerpt, AQ.LEADERBOARD_EXCERPT_SQL),
    "latest_player_weeks": (FJ.latest_player_weeks, FQ.LATEST_PLAYER_WEEKS_SQL),
    "apply_stat_corrections": (FJ.apply_stat_corrections, FQ.APPLY_STAT_CORRECTIONS_SQL),
    "corrected_season_baseline": (FJ.corrected_season_baseline, FQ.CORRECTED_SEASON_BASELINE_SQL),
    "corrected_leaderboard": (FJ.corrected_leaderboard, FQ.CORRECTED_LEADERBOARD_SQL),
    "restated_rows": (FJ.restated_rows, FQ.RESTATED_ROWS_SQL),
    "weekly_quality_summary": (FJ.weekly_quality_summary, FQ.WEEKLY_QUALITY_SUMMARY_SQL),
    "quarantine_invalid_player_weeks": (FJ.quarantine_invalid_player_weeks, FQ.QUARANTINE_INVALID_PLAYER_WEEKS_SQL),
    "display_name_variants": (FJ.display_name_variants, FQ.DISPLAY_NAME_VARIANTS_SQL),
    "receiver_position_drift": (FJ.receiver_position_drift, FQ.RECEIVER_POSITION_DRIFT_SQL),
    "split_stints": (FJ.split_stints, FQ.SPLIT_STINTS_SQL),
    "tied_primary_weeks": (FJ.tied_primary_weeks, FQ.TIED_PRIMARY_WEEKS_SQL),
    "receiver_weeks_without_passer": (FJ.receiver_weeks_without_passer, FQ.RECEIVER_WEEKS_WITHOUT_PASSER_SQL),
    "schedule_coverage": (FJ.schedule_coverage, FQ.SCHEDULE_COVERAGE_SQL),
    "late_arriving_rows": (FJ.late_arriving_rows, FQ.LATE_ARRIVING_ROWS_SQL),
    "unify_player_identities": (FJ.unify_player_identities, IdQ.UNIFY_PLAYER_IDENTITIES_SQL),
    "unified_leaderboard": (FJ.unified_leaderboard, IdQ.UNIFIED_LEADERBOARD_SQL),
    "identify_unmatched_players": (FJ.identify_unmatched_players, IdQ.IDENTIFY_UNMATCHED_PLAYERS_SQL),
    "passer_switch_effects": (IJ.passer_switch_effects, IQ.PASSER_SWITCH_EFFECTS_SQL),
    "passer_era_splits": (IJ.passer_era_splits, IQ.PASSER_ERA_SPLITS_SQL),
    "blend_weight_sweep": (SJ.blend_weight_sweep, SQ.BLEND_WEIGHT_SWEEP_SQL),
    "blend_rank_stability": (SJ.blend_rank_stability, SQ.BLEND_RANK_STABILITY_SQL),
    "season_partitioned_store": (ST.season_partitioned_store, AQ.SEASON_PARTITIONED_STORE_SQL),
    "full_analysis_run": (ST.full_analysis_run, AQ.FULL_ANALYSIS_RUN_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duck(folder)
    assert_same(job(spark, folder), con, sql)

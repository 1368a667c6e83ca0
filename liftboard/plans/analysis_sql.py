"""Reference SQL (DuckDB dialect) for the stages of the leaderboard analysis.

Each constant is a complete query over a table or view named ``player_weeks``
and states independently what the matching Spark stage returns, under the
default parameters. Tests run both and compare. Shares are summed in the same
fixed point as the Spark plan, so totals agree to the last bit.
"""

from __future__ import annotations

def analysis_stages(
    source: str = "player_weeks",
    first_season: int = 2006,
    last_season: int = 2024,
    min_games: int = 6,
    min_qbs: int = 2,
    min_starts: int = 50,
    min_receivers: int = 10,
    yards_weight: float = 0.5,
    with_ctes: str = "",
) -> str:
    """The analysis stages as common table expressions over the feed ``source``.

    ``with_ctes`` are extra expressions placed first, such as one that builds
    ``source`` itself.
    """
    w = repr(float(yards_weight))
    return f"""
WITH {with_ctes}weekly AS (
    SELECT season, week, season_type, recent_team, player_id, player_display_name, position,
           attempts,
           CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END AS receiving_yards,
           receiving_tds, targets, receptions
    FROM {source}
    WHERE season_type = 'REG' AND season BETWEEN {first_season} AND {last_season}
),
receivers AS (
    SELECT season, week, season_type, recent_team, player_id, player_display_name, position,
           attempts, coalesce(receiving_yards, 0.0) AS receiving_yards,
           coalesce(receiving_tds, 0) AS receiving_tds, targets, receptions
    FROM weekly WHERE position IN ('WR', 'TE')
),
baseline AS (
    SELECT season,
           CAST(sum(receiving_yards) AS DOUBLE) AS lg_total_rec_yards,
           CAST(sum(receiving_tds) AS BIGINT) AS lg_total_rec_tds,
           count(player_id) AS lg_player_weeks,
           CASE WHEN count(player_id) = 0 THEN NULL
                ELSE CAST(sum(receiving_yards) AS DOUBLE) / count(player_id) END AS lg_ypg,
           CASE WHEN count(player_id) = 0 THEN NULL
                ELSE CAST(sum(receiving_tds) AS DOUBLE) / count(player_id) END AS lg_tdpg
    FROM receivers WHERE season IS NOT NULL
    GROUP BY season
),
passers AS (
    SELECT season, week, recent_team, player_id, player_display_name,
           coalesce(attempts, 0) AS attempts
    FROM weekly
    WHERE position = 'QB' AND season IS NOT NULL AND week IS NOT NULL AND recent_team IS NOT NULL
),
primary_qb AS (
    SELECT season, week, recent_team,
           first(player_id ORDER BY attempts DESC, player_id ASC)
               FILTER (WHERE player_id IS NOT NULL) AS qb_id,
           first(player_display_name ORDER BY attempts DESC, (player_id IS NULL) ASC,
                 player_id ASC, player_display_name ASC)
               FILTER (WHERE player_display_name IS NOT NULL) AS qb_name
    FROM passers
    GROUP BY season, week, recent_team
),
attributed AS (
    SELECT r.*, p.qb_id, p.qb_name
    FROM receivers r
    JOIN primary_qb p
      ON r.season = p.season AND r.week = p.week AND r.recent_team = p.recent_team
),
stint_totals AS (
    SELECT season, qb_id, qb_name, player_id, player_display_name, position,
           count(*) AS games_together,
           CAST(coalesce(sum(receiving_yards), 0) AS DOUBLE) AS total_rec_yards,
           CAST(coalesce(sum(receiving_tds), 0) AS BIGINT) AS total_rec_tds,
           CAST(coalesce(sum(targets), 0) AS BIGINT) AS total_targets,
           CAST(coalesce(sum(receptions), 0) AS BIGINT) AS total_receptions
    FROM attributed
    WHERE season IS NOT NULL AND qb_id IS NOT NULL AND qb_name IS NOT NULL
      AND player_id IS NOT NULL AND player_display_name IS NOT NULL AND position IS NOT NULL
    GROUP BY season, qb_id, qb_name, player_id, player_display_name, position
),
stint_rates AS (
    SELECT s.*,
           s.total_rec_yards / s.games_together AS raw_ypg,
           CAST(s.total_rec_tds AS DOUBLE) / s.games_together AS raw_tdpg,
           b.lg_ypg, b.lg_tdpg
    FROM stint_totals s LEFT JOIN baseline b ON s.season = b.season
),
stints AS (
    SELECT *,
           CASE WHEN lg_ypg = 0 THEN NULL ELSE raw_ypg / lg_ypg END AS era_adj_ypg,
           CASE WHEN lg_tdpg = 0 THEN NULL ELSE raw_tdpg / lg_tdpg END AS era_adj_tdpg
    FROM stint_rates
),
qualifying AS (
    SELECT * FROM stints WHERE games_together >= {min_games}
),
exposure AS (
    SELECT player_id, count(DISTINCT qb_id) AS num_total_qbs, count(*) AS total_qualifying_seasons
    FROM qualifying
    GROUP BY player_id
    HAVING count(DISTINCT qb_id) >= {min_qbs}
),
cohort AS (
    SELECT q.* FROM qualifying q WHERE q.player_id IN (SELECT player_id FROM exposure)
),
extremes AS (
    SELECT player_id,
           first(season ORDER BY era_adj_ypg DESC, season, qb_id)
               FILTER (WHERE era_adj_ypg IS NOT NULL) AS best_ypg_season,
           first(qb_id ORDER BY era_adj_ypg DESC, season, qb_id)
               FILTER (WHERE era_adj_ypg IS NOT NULL) AS best_ypg_qb,
           first(season ORDER BY era_adj_tdpg DESC, season, qb_id)
               FILTER (WHERE era_adj_tdpg IS NOT NULL) AS best_tdpg_season,
           first(qb_id ORDER BY era_adj_tdpg DESC, season, qb_id)
               FILTER (WHERE era_adj_tdpg IS NOT NULL) AS best_tdpg_qb,
           first(season ORDER BY era_adj_ypg ASC, season, qb_id)
               FILTER (WHERE era_adj_ypg IS NOT NULL) AS worst_ypg_season,
           first(qb_id ORDER BY era_adj_ypg ASC, season, qb_id)
               FILTER (WHERE era_adj_ypg IS NOT NULL) AS worst_ypg_qb,
           first(season ORDER BY era_adj_tdpg ASC, season, qb_id)
               FILTER (WHERE era_adj_tdpg IS NOT NULL) AS worst_tdpg_season,
           first(qb_id ORDER BY era_adj_tdpg ASC, season, qb_id)
               FILTER (WHERE era_adj_tdpg IS NOT NULL) AS worst_tdpg_qb
    FROM cohort
    GROUP BY player_id
),
flagged AS (
    SELECT c.*,
           e.best_ypg_season, e.best_ypg_qb, e.best_tdpg_season, e.best_tdpg_qb,
           e.worst_ypg_season, e.worst_ypg_qb, e.worst_tdpg_season, e.worst_tdpg_qb,
           CASE WHEN c.season = e.best_ypg_season AND c.qb_id = e.best_ypg_qb THEN 1 ELSE 0 END AS is_ypg_high,
           CASE WHEN c.season = e.best_tdpg_season AND c.qb_id = e.best_tdpg_qb THEN 1 ELSE 0 END AS is_tdpg_high,
           CASE WHEN c.season = e.worst_ypg_season AND c.qb_id = e.worst_ypg_qb THEN 1 ELSE 0 END AS is_ypg_low,
           CASE WHEN c.season = e.worst_tdpg_season AND c.qb_id = e.worst_tdpg_qb THEN 1 ELSE 0 END AS is_tdpg_low
    FROM cohort c JOIN extremes e ON c.player_id = e.player_id
),
starts AS (
    SELECT qb_id, count(*) AS career_starts
    FROM primary_qb WHERE qb_id IS NOT NULL
    GROUP BY qb_id
),
pair_totals AS (
    SELECT qb_id, qb_name, player_id, player_display_name, position,
           CAST(max(is_ypg_high) AS INTEGER) AS ypg_career_high,
           CAST(max(is_tdpg_high) AS INTEGER) AS tdpg_career_high,
           CAST(max(is_ypg_low) AS INTEGER) AS ypg_career_low,
           CAST(max(is_tdpg_low) AS INTEGER) AS tdpg_career_low,
           count(*) AS seasons_together,
           max(raw_ypg) AS best_raw_ypg, max(raw_tdpg) AS best_raw_tdpg,
           min(raw_ypg) AS worst_raw_ypg, min(raw_tdpg) AS worst_raw_tdpg,
           max(era_adj_ypg) AS best_era_adj_ypg, max(era_adj_tdpg) AS best_era_adj_tdpg,
           min(era_adj_ypg) AS worst_era_adj_ypg, min(era_adj_tdpg) AS worst_era_adj_tdpg,
           CAST(sum(games_together) AS BIGINT) AS total_games
    FROM flagged
    WHERE qb_id IN (SELECT qb_id FROM starts WHERE career_starts >= {min_starts})
    GROUP BY qb_id, qb_name, player_id, player_display_name, position
),
pairs AS (
    SELECT p.*, x.num_total_qbs, x.total_qualifying_seasons,
           1.0::DOUBLE / x.num_total_qbs AS expected_share_equal,
           CAST(p.seasons_together AS DOUBLE) / x.total_qualifying_seasons AS expected_share_seasons
    FROM pair_totals p LEFT JOIN exposure x ON p.player_id = x.player_id
),
totals AS (
    SELECT qb_id, qb_name,
           count(*) AS qualifying_receivers,
           CAST(sum(ypg_career_high) AS BIGINT) AS ypg_highs,
           CAST(sum(tdpg_career_high) AS BIGINT) AS tdpg_highs,
           CAST(sum(ypg_career_low) AS BIGINT) AS ypg_lows,
           CAST(sum(tdpg_career_low) AS BIGINT) AS tdpg_lows,
           CAST(sum(CAST(round(expected_share_equal * 1e12) AS BIGINT)) AS BIGINT) / 1e12 AS expected_equal,
           CAST(sum(CAST(round(expected_share_seasons * 1e12) AS BIGINT)) AS BIGINT) / 1e12 AS expected_seasons
    FROM pairs
    GROUP BY qb_id, qb_name
),
oe AS (
    SELECT t.*,
           CASE WHEN expected_seasons = 0 THEN NULL ELSE ypg_highs / expected_seasons END AS elev_ypg_oe,
           CASE WHEN expected_seasons = 0 THEN NULL ELSE tdpg_highs / expected_seasons END AS elev_tdpg_oe,
           CASE WHEN expected_seasons = 0 THEN NULL ELSE ypg_lows / expected_seasons END AS depr_ypg_oe,
           CASE WHEN expected_seasons = 0 THEN NULL ELSE tdpg_lows / expected_seasons END AS depr_tdpg_oe
    FROM totals t
),
blends AS (
    SELECT *,
           {w}::DOUBLE * elev_ypg_oe + (1.0::DOUBLE - {w}::DOUBLE) * elev_tdpg_oe AS elev_blended,
           {w}::DOUBLE * depr_ypg_oe + (1.0::DOUBLE - {w}::DOUBLE) * depr_tdpg_oe AS depr_blended
    FROM oe
),
scores AS (
    SELECT b.qb_id, b.qb_name, b.qualifying_receivers, b.ypg_highs, b.tdpg_highs, b.ypg_lows,
           b.tdpg_lows, b.expected_equal, b.expected_seasons,
           b.elev_ypg_oe, b.elev_tdpg_oe, b.elev_blended,
           b.depr_ypg_oe, b.depr_tdpg_oe, b.depr_blended,
           b.elev_ypg_oe - b.depr_ypg_oe AS net_ypg,
           b.elev_tdpg_oe - b.depr_tdpg_oe AS net_tdpg,
           b.elev_blended - b.depr_blended AS net_blended,
           CAST(b.ypg_highs AS DOUBLE) / b.qualifying_receivers AS yards_rate,
           CAST(b.tdpg_highs AS DOUBLE) / b.qualifying_receivers AS td_rate,
           s.career_starts
    FROM blends b LEFT JOIN starts s ON b.qb_id = s.qb_id
),
board AS (
    SELECT * FROM scores WHERE qualifying_receivers >= {min_receivers}
),
ranked AS (
    SELECT row_number() OVER (ORDER BY round(net_blended, 9) DESC, qb_id, qb_name) AS rank, *
    FROM board
)
"""


# Stages under the default parameters, shared by the queries below.
ANALYSIS_STAGES = analysis_stages()

STINT_COLUMNS_SQL = """season, qb_id, qb_name, player_id, player_display_name, position,
       games_together, total_rec_yards, total_rec_tds, total_targets, total_receptions,
       raw_ypg, raw_tdpg, lg_ypg, lg_tdpg, era_adj_ypg, era_adj_tdpg"""

TYPED_WEEKLY_SCAN_SQL = """
SELECT season, week, season_type, recent_team, player_id, player_display_name, position,
       attempts,
       CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END AS receiving_yards,
       receiving_tds, targets, receptions
FROM player_weeks WHERE season BETWEEN 2006 AND 2024
"""

LEAGUE_SEASON_BASELINE_SQL = ANALYSIS_STAGES + "SELECT * FROM baseline"

PRIMARY_PASSERS_SQL = ANALYSIS_STAGES + "SELECT * FROM primary_qb"

ATTRIBUTED_RECEIVER_WEEKS_SQL = ANALYSIS_STAGES + "SELECT * FROM attributed"

RECEIVER_STINTS_SQL = ANALYSIS_STAGES + f"SELECT {STINT_COLUMNS_SQL} FROM stints"

QUALIFYING_STINTS_SQL = ANALYSIS_STAGES + f"SELECT {STINT_COLUMNS_SQL} FROM qualifying"

MULTI_PASSER_COHORT_SQL = ANALYSIS_STAGES + f"SELECT {STINT_COLUMNS_SQL} FROM cohort"

RECEIVER_CAREER_EXTREMES_SQL = ANALYSIS_STAGES + "SELECT * FROM extremes"

FLAGGED_COHORT_SQL = ANALYSIS_STAGES + "SELECT * FROM flagged"

PASSER_CAREER_STARTS_SQL = ANALYSIS_STAGES + "SELECT * FROM starts"

RECEIVER_EXPOSURE_SQL = ANALYSIS_STAGES + "SELECT * FROM exposure"

RECEIVER_PAIR_BREAKDOWN_SQL = ANALYSIS_STAGES + "SELECT * FROM pairs"

PASSER_TOTALS_SQL = ANALYSIS_STAGES + "SELECT * FROM totals"

PASSER_SCORES_UNFILTERED_SQL = ANALYSIS_STAGES + "SELECT * FROM scores"

PASSER_LIFT_LEADERBOARD_SQL = ANALYSIS_STAGES + "SELECT * FROM board"

RANKED_LEADERBOARD_SQL = ANALYSIS_STAGES + "SELECT * FROM ranked"

LEADERBOARD_EXCERPT_SQL = ANALYSIS_STAGES + """
SELECT rank, qb_id, qb_name, net_blended, elev_blended, depr_blended, qualifying_receivers
FROM ranked
WHERE rank <= 10 OR rank > (SELECT count(*) FROM ranked) - 5
"""

FULL_ANALYSIS_RUN_SQL = ANALYSIS_STAGES + """
SELECT 'leaderboard' AS output, count(*) AS row_count FROM board
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'baseline', count(*) FROM baseline
"""

SEASON_PARTITIONED_STORE_SQL = """
SELECT season, count(*) AS rows FROM player_weeks GROUP BY season
"""

"""Reference SQL (DuckDB dialect) for the statistical readings of the leaderboard."""

from __future__ import annotations

from liftboard.plans.analysis_sql import ANALYSIS_STAGES

PASSER_SWITCH_EFFECTS_SQL = ANALYSIS_STAGES + """,
rated AS (
    SELECT * FROM qualifying
    WHERE era_adj_ypg IS NOT NULL AND era_adj_tdpg IS NOT NULL AND player_id <> '00-0000000' AND qb_id <> '00-0000000'
),
changes AS (
    SELECT b.season, a.qb_id AS old_qb, b.qb_id AS new_qb,
           b.era_adj_ypg - a.era_adj_ypg AS ypg, b.era_adj_tdpg - a.era_adj_tdpg AS tdpg
    FROM rated a JOIN rated b ON a.player_id = b.player_id AND b.season = a.season + 1
),
stays AS (SELECT season, avg(ypg) AS ypg, avg(tdpg) AS tdpg FROM changes WHERE old_qb = new_qb GROUP BY season),
net AS (
    SELECT old_qb, new_qb, c.ypg - s.ypg AS ypg, c.tdpg - s.tdpg AS tdpg
    FROM changes c JOIN stays s USING (season) WHERE old_qb <> new_qb
),
arrivals AS (SELECT new_qb AS qb_id, count(*) AS n, avg(ypg) AS ypg, avg(tdpg) AS tdpg FROM net GROUP BY new_qb),
departures AS (SELECT old_qb AS qb_id, count(*) AS n, avg(ypg) AS ypg, avg(tdpg) AS tdpg FROM net GROUP BY old_qb)
SELECT coalesce(a.qb_id, d.qb_id) AS qb_id,
       coalesce(a.n, 0) AS arrivals, a.ypg AS arrival_ypg_change, a.tdpg AS arrival_tdpg_change,
       coalesce(d.n, 0) AS departures, d.ypg AS departure_ypg_change, d.tdpg AS departure_tdpg_change
FROM arrivals a FULL JOIN departures d ON a.qb_id = d.qb_id
"""

PASSER_ERA_SPLITS_SQL = ANALYSIS_STAGES + """,
season_starts AS (SELECT qb_id, season, count(*) AS n FROM primary_qb WHERE qb_id IS NOT NULL GROUP BY qb_id, season),
halves AS (
    SELECT s.qb_id, s.season, s.n,
           CASE WHEN 2 * coalesce((SELECT sum(b.n) FROM season_starts b WHERE b.qb_id = s.qb_id AND b.season < s.season), 0)
                     < c.career_starts THEN 1 ELSE 2 END AS half
    FROM season_starts s JOIN starts c ON s.qb_id = c.qb_id
),
half_pairs AS (
    SELECT f.qb_id, f.qb_name, h.half, f.player_id,
           max(is_ypg_high) AS yh, max(is_tdpg_high) AS th, max(is_ypg_low) AS yl, max(is_tdpg_low) AS tl,
           CAST(count(*) AS DOUBLE) / any_value(x.total_qualifying_seasons) AS share
    FROM flagged f
    JOIN halves h ON f.qb_id = h.qb_id AND f.season = h.season
    JOIN board b ON f.qb_id = b.qb_id AND f.qb_name = b.qb_name
    JOIN exposure x ON f.player_id = x.player_id
    GROUP BY f.qb_id, f.qb_name, h.half, f.player_id, f.player_display_name, f.position
),
half_totals AS (
    SELECT qb_id, qb_name, half, count(*) AS qualifying_receivers,
           CAST(sum(yh) AS BIGINT) AS ypg_highs, CAST(sum(th) AS BIGINT) AS tdpg_highs,
           CAST(sum(yl) AS BIGINT) AS ypg_lows, CAST(sum(tl) AS BIGINT) AS tdpg_lows, sum(share) AS expected_seasons
    FROM half_pairs GROUP BY qb_id, qb_name, half
)
SELECT t.qb_id, t.qb_name, t.half,
       (SELECT CAST(sum(n) AS BIGINT) FROM halves h WHERE h.qb_id = t.qb_id AND h.half = t.half) AS starts,
       qualifying_receivers, ypg_highs, tdpg_highs, ypg_lows, tdpg_lows, expected_seasons,
       ypg_highs / expected_seasons AS elev_ypg_oe, tdpg_highs / expected_seasons AS elev_tdpg_oe,
       (ypg_highs + tdpg_highs) / expected_seasons / 2 AS elev_blended,
       ypg_lows / expected_seasons AS depr_ypg_oe, tdpg_lows / expected_seasons AS depr_tdpg_oe,
       (ypg_lows + tdpg_lows) / expected_seasons / 2 AS depr_blended,
       (ypg_highs - ypg_lows) / expected_seasons AS net_ypg, (tdpg_highs - tdpg_lows) / expected_seasons AS net_tdpg,
       (ypg_highs + tdpg_highs - ypg_lows - tdpg_lows) / expected_seasons / 2 AS net_blended
FROM half_totals t
"""

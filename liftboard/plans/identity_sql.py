"""Reference SQL (DuckDB dialect) for the jobs that give players one identity."""

from __future__ import annotations

from liftboard.plans.analysis_sql import analysis_stages

_KNOWN = "player_id IS NOT NULL AND player_id <> '00-0000000'"

_UNIFIED = f"""
id_names AS (
    SELECT player_id, player_display_name AS name, count(*) AS n
    FROM player_weeks WHERE {_KNOWN} GROUP BY player_id, player_display_name
),
id_name AS (
    SELECT player_id, first(name ORDER BY n DESC, name) FILTER (WHERE name IS NOT NULL) AS name
    FROM id_names GROUP BY player_id
),
id_position AS (
    SELECT player_id,
           CASE WHEN count(*) FILTER (WHERE position = 'WR') >= count(*) FILTER (WHERE position = 'TE')
                THEN 'WR' ELSE 'TE' END AS receiver_position
    FROM player_weeks WHERE {_KNOWN} GROUP BY player_id
),
unified AS (
    SELECT w.* REPLACE (
        CASE WHEN i.player_id IS NULL THEN w.player_display_name ELSE i.name END AS player_display_name,
        CASE WHEN i.player_id IS NOT NULL AND w.position IN ('WR', 'TE') THEN p.receiver_position
             ELSE w.position END AS position)
    FROM player_weeks w
    LEFT JOIN id_name i ON w.player_id = i.player_id
    LEFT JOIN id_position p ON w.player_id = p.player_id
),
"""

UNIFY_PLAYER_IDENTITIES_SQL = "WITH " + _UNIFIED.rstrip().rstrip(",") + "\nSELECT * FROM unified"

UNIFIED_LEADERBOARD_SQL = analysis_stages(source="unified", with_ctes=_UNIFIED) + "SELECT * FROM board"

_NORM = r"regexp_replace(trim(lower(nfc_normalize(player_display_name))), '\s+', ' ', 'g')"

IDENTIFY_UNMATCHED_PLAYERS_SQL = f"""
WITH known AS (
    SELECT season, recent_team, {_NORM} AS norm, min(player_id) AS matched
    FROM player_weeks
    WHERE {_KNOWN} AND recent_team IS NOT NULL AND player_display_name IS NOT NULL
    GROUP BY season, recent_team, norm
    HAVING count(DISTINCT player_id) = 1
),
named AS (
    SELECT *, coalesce({_KNOWN}, false) AS given, nullif({_NORM}, '') AS norm FROM player_weeks
)
SELECT n.* EXCLUDE (given, norm)
         REPLACE (CASE WHEN given THEN player_id ELSE coalesce(k.matched, 'name:' || n.norm, player_id) END AS player_id),
       CASE WHEN given THEN 'given' WHEN k.matched IS NOT NULL THEN 'matched'
            WHEN n.norm IS NOT NULL THEN 'name' ELSE 'none' END AS id_source
FROM named n
LEFT JOIN known k ON n.season = k.season AND n.recent_team = k.recent_team AND n.norm = k.norm
"""

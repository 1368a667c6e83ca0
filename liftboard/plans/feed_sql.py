"""Reference SQL (DuckDB dialect) for the feed-hygiene and data-quality jobs.

Each constant is a complete query over views named ``player_weeks``,
``stat_corrections`` and ``game_schedule`` and states independently what the
matching Spark job returns.
"""

from __future__ import annotations

from liftboard.plans.analysis_sql import analysis_stages

_VERSION_KEY_PRESENT = """season IS NOT NULL AND season_type IS NOT NULL AND week IS NOT NULL
      AND recent_team IS NOT NULL AND player_id IS NOT NULL
      AND player_display_name IS NOT NULL AND position IS NOT NULL"""

_CORRECTION_KEY_PRESENT = """season IS NOT NULL AND season_type IS NOT NULL AND week IS NOT NULL
      AND recent_team IS NOT NULL AND player_id IS NOT NULL"""

# Common table expressions: ``current_feed`` (the latest view of player_weeks)
# and ``corrected_feed`` (it with the corrections merged, plus corrected_by).
FEED_STAGES = f"""
feed_distinct AS (SELECT DISTINCT * FROM player_weeks),
feed_keyed AS (SELECT * FROM feed_distinct WHERE {_VERSION_KEY_PRESENT}),
feed_latest AS (
    SELECT season, season_type, week, recent_team, player_id, player_display_name, position,
           max(ingested_at) AS ingested_at
    FROM feed_keyed
    GROUP BY season, season_type, week, recent_team, player_id, player_display_name, position
),
current_feed AS (
    SELECT k.* FROM feed_keyed k
    JOIN feed_latest l
      ON k.season = l.season AND k.season_type = l.season_type AND k.week = l.week
     AND k.recent_team = l.recent_team AND k.player_id = l.player_id
     AND k.player_display_name = l.player_display_name AND k.position = l.position
     AND k.ingested_at = l.ingested_at
    UNION ALL
    SELECT * FROM feed_distinct WHERE NOT ({_VERSION_KEY_PRESENT})
),
corr_distinct AS (
    SELECT DISTINCT * FROM stat_corrections WHERE {_CORRECTION_KEY_PRESENT}
),
corr_winner AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY season, season_type, week, recent_team, player_id
            ORDER BY corrected_at DESC, correction_id DESC) AS rn
        FROM corr_distinct)
    WHERE rn = 1
),
corr_loaded AS (
    SELECT season, season_type, week, recent_team, player_id, max(ingested_at) AS loaded
    FROM current_feed WHERE {_CORRECTION_KEY_PRESENT}
    GROUP BY season, season_type, week, recent_team, player_id
),
corr_applicable AS (
    SELECT w.*, l.loaded
    FROM corr_winner w
    LEFT JOIN corr_loaded l
      ON w.season = l.season AND w.season_type = l.season_type AND w.week = l.week
     AND w.recent_team = l.recent_team AND w.player_id = l.player_id
    WHERE l.loaded IS NULL OR w.corrected_at > l.loaded
),
corrected_feed AS (
    SELECT c.season, c.week, c.season_type, c.recent_team, c.opponent_team, c.player_id,
           c.player_display_name, c.position, c.completions,
           CASE WHEN a.correction_id IS NULL THEN c.attempts ELSE a.attempts END AS attempts,
           c.passing_yards, c.passing_tds, c.interceptions, c.carries, c.rushing_yards,
           CASE WHEN a.correction_id IS NULL THEN c.receptions ELSE a.receptions END AS receptions,
           CASE WHEN a.correction_id IS NULL THEN c.targets ELSE a.targets END AS targets,
           CASE WHEN a.correction_id IS NULL THEN c.receiving_yards ELSE a.receiving_yards END
               AS receiving_yards,
           CASE WHEN a.correction_id IS NULL THEN c.receiving_tds ELSE a.receiving_tds END
               AS receiving_tds,
           c.ingested_at, a.correction_id AS corrected_by
    FROM current_feed c
    LEFT JOIN corr_applicable a
      ON c.season = a.season AND c.season_type = a.season_type AND c.week = a.week
     AND c.recent_team = a.recent_team AND c.player_id = a.player_id
    WHERE a.action IS NULL OR a.action <> 'void'
    UNION ALL
    SELECT season, week, season_type, recent_team, CAST(NULL AS VARCHAR) AS opponent_team,
           player_id, player_display_name, position, CAST(NULL AS BIGINT) AS completions,
           attempts, CAST(NULL AS DOUBLE) AS passing_yards, CAST(NULL AS BIGINT) AS passing_tds,
           CAST(NULL AS BIGINT) AS interceptions, CAST(NULL AS BIGINT) AS carries,
           CAST(NULL AS DOUBLE) AS rushing_yards, receptions, targets, receiving_yards,
           receiving_tds, corrected_at AS ingested_at, correction_id AS corrected_by
    FROM corr_applicable
    WHERE loaded IS NULL AND action IN ('update', 'insert')
),
corrected_weeks AS (SELECT * EXCLUDE (corrected_by) FROM corrected_feed),
"""

LATEST_PLAYER_WEEKS_SQL = "WITH " + FEED_STAGES.rstrip().rstrip(",") + "\nSELECT * FROM current_feed"

APPLY_STAT_CORRECTIONS_SQL = (
    "WITH " + FEED_STAGES.rstrip().rstrip(",") + "\nSELECT * FROM corrected_feed"
)

CORRECTED_SEASON_BASELINE_SQL = (
    analysis_stages(source="corrected_weeks", with_ctes=FEED_STAGES) + "SELECT * FROM baseline"
)

CORRECTED_LEADERBOARD_SQL = (
    analysis_stages(source="corrected_weeks", with_ctes=FEED_STAGES) + "SELECT * FROM board"
)

RESTATED_ROWS_SQL = f"""
SELECT season, season_type, week, recent_team, player_id,
       count(DISTINCT ingested_at) AS versions, count(*) AS rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM player_weeks
WHERE {_CORRECTION_KEY_PRESENT}
GROUP BY season, season_type, week, recent_team, player_id
HAVING count(DISTINCT ingested_at) >= 2
"""

WEEKLY_QUALITY_SUMMARY_SQL = f"""
WITH counts AS (
    SELECT season, count(*) AS rows,
           count(*) FILTER (WHERE player_id IS NULL) AS null_player_id,
           count(*) FILTER (WHERE recent_team IS NULL) AS null_team,
           count(*) FILTER (WHERE player_display_name IS NULL) AS null_name,
           count(*) FILTER (WHERE position IS NULL) AS null_position,
           count(*) FILTER (WHERE isnan(receiving_yards)) AS nan_yards,
           count(*) FILTER (WHERE player_id = '00-0000000') AS placeholder_rows
    FROM player_weeks GROUP BY season
),
distinct_rows AS (
    SELECT season, count(*) AS n FROM (SELECT DISTINCT * FROM player_weeks) GROUP BY season
),
restated AS (
    SELECT season, count(*) AS restated_keys FROM (
        SELECT season FROM player_weeks WHERE {_CORRECTION_KEY_PRESENT}
        GROUP BY season, season_type, week, recent_team, player_id
        HAVING count(DISTINCT ingested_at) > 1)
    GROUP BY season
)
SELECT c.season, c.rows, c.null_player_id, c.null_team, c.null_name, c.null_position,
       c.nan_yards, c.placeholder_rows, c.rows - d.n AS repeated_copies,
       coalesce(r.restated_keys, 0) AS restated_keys
FROM counts c JOIN distinct_rows d ON c.season = d.season
LEFT JOIN restated r ON c.season = r.season
"""

QUARANTINE_INVALID_PLAYER_WEEKS_SQL = """
SELECT * FROM (
    SELECT *,
        CASE
            WHEN season IS NULL OR week IS NULL OR season_type IS NULL OR recent_team IS NULL
                 OR player_id IS NULL OR position IS NULL THEN 'null_key'
            WHEN NOT regexp_full_match(recent_team, '[A-Z]{4}') THEN 'bad_team'
            WHEN position NOT IN ('QB', 'RB', 'WR', 'TE', 'FB', 'K') THEN 'bad_position'
            WHEN season_type NOT IN ('REG', 'POST') THEN 'bad_season_type'
            WHEN coalesce(isnan(receiving_yards), false) OR coalesce(isnan(passing_yards), false)
                 OR coalesce(isnan(rushing_yards), false) THEN 'nan_measure'
            WHEN coalesce(completions < 0, false) OR coalesce(attempts < 0, false)
                 OR coalesce(passing_tds < 0, false) OR coalesce(interceptions < 0, false)
                 OR coalesce(carries < 0, false) OR coalesce(receptions < 0, false)
                 OR coalesce(targets < 0, false) OR coalesce(receiving_tds < 0, false)
                 THEN 'negative_count'
        END AS reason
    FROM player_weeks)
WHERE reason IS NOT NULL
"""

DISPLAY_NAME_VARIANTS_SQL = """
WITH names AS (
    SELECT player_id, player_display_name, count(*) AS n
    FROM player_weeks
    WHERE player_id IS NOT NULL AND player_display_name IS NOT NULL
    GROUP BY player_id, player_display_name
)
SELECT player_id,
       list_sort(list(player_display_name)) AS names,
       count(*) AS name_count,
       count(DISTINCT regexp_replace(trim(lower(nfc_normalize(player_display_name))), '\\s+', ' ', 'g'))
           AS normalized_count,
       CAST(sum(n) AS BIGINT) AS rows
FROM names
GROUP BY player_id
HAVING count(*) >= 2
"""

RECEIVER_POSITION_DRIFT_SQL = """
WITH positions AS (
    SELECT player_id, position, count(*) AS n
    FROM player_weeks
    WHERE season_type = 'REG' AND player_id IS NOT NULL AND position IS NOT NULL
    GROUP BY player_id, position
)
SELECT player_id, list_sort(list(position)) AS positions, CAST(sum(n) AS BIGINT) AS rows
FROM positions
GROUP BY player_id
HAVING count(*) >= 2 AND bool_or(position IN ('WR', 'TE'))
"""

SPLIT_STINTS_SQL = analysis_stages() + """
SELECT season, qb_id, player_id, count(*) AS stint_rows,
       CAST(sum(games_together) AS BIGINT) AS games,
       list_sort(list(DISTINCT player_display_name)) AS names,
       list_sort(list(DISTINCT position)) AS positions,
       count(*) FILTER (WHERE games_together >= 6) AS qualifying_rows,
       sum(games_together) >= 6 AS would_qualify
FROM stints
GROUP BY season, qb_id, player_id
HAVING count(*) >= 2
"""

TIED_PRIMARY_WEEKS_SQL = analysis_stages() + """,
tops AS (
    SELECT season, week, recent_team, max(attempts) AS attempts
    FROM passers GROUP BY season, week, recent_team
),
tied AS (
    SELECT t.season, t.week, t.recent_team, t.attempts,
           list_sort(list(DISTINCT p.player_id)) AS tied_passers
    FROM tops t
    JOIN passers p
      ON p.season = t.season AND p.week = t.week AND p.recent_team = t.recent_team
     AND p.attempts = t.attempts
    WHERE p.player_id IS NOT NULL
    GROUP BY t.season, t.week, t.recent_team, t.attempts
)
SELECT season, week, recent_team, tied_passers, attempts, tied_passers[1] AS chosen
FROM tied WHERE len(tied_passers) >= 2
"""

RECEIVER_WEEKS_WITHOUT_PASSER_SQL = analysis_stages() + """
SELECT r.season, count(*) AS receiver_rows,
       count(*) FILTER (WHERE p.season IS NULL) AS unattributed_rows,
       count(*) FILTER (WHERE r.player_id IS NULL) AS null_id_rows
FROM receivers r
LEFT JOIN primary_qb p
  ON r.season = p.season AND r.week = p.week AND r.recent_team = p.recent_team
GROUP BY r.season
"""

SCHEDULE_COVERAGE_SQL = """
WITH fed AS (
    SELECT season, season_type, week, recent_team AS team, count(*) AS feed_rows
    FROM player_weeks WHERE recent_team IS NOT NULL
    GROUP BY season, season_type, week, recent_team
),
scheduled AS (
    SELECT DISTINCT season, season_type, week, team FROM (
        SELECT season, season_type, week, home_team AS team FROM game_schedule
        UNION ALL
        SELECT season, season_type, week, away_team AS team FROM game_schedule)
)
SELECT f.season, f.season_type, f.week, f.team, 'feed_only' AS side, f.feed_rows
FROM fed f ANTI JOIN scheduled s USING (season, season_type, week, team)
UNION ALL
SELECT s.season, s.season_type, s.week, s.team, 'schedule_only' AS side, CAST(0 AS BIGINT)
FROM scheduled s ANTI JOIN fed f USING (season, season_type, week, team)
"""

LATE_ARRIVING_ROWS_SQL = """
WITH games AS (
    SELECT season, season_type, week, home_team AS team, kickoff FROM game_schedule
    WHERE kickoff IS NOT NULL
    UNION ALL
    SELECT season, season_type, week, away_team AS team, kickoff FROM game_schedule
    WHERE kickoff IS NOT NULL
),
matched AS (
    SELECT p.season, p.season_type, p.week,
           epoch_us(p.ingested_at) - epoch_us(g.kickoff) AS delay
    FROM player_weeks p
    JOIN games g
      ON p.season = g.season AND p.season_type = g.season_type AND p.week = g.week
     AND p.recent_team = g.team
)
SELECT season, season_type, week, count(*) AS matched_rows,
       count(*) FILTER (WHERE delay > 604800000000) AS late_rows,
       CAST(max(delay) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM matched
GROUP BY season, season_type, week
"""

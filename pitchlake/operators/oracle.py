"""DuckDB statements that state independently what the Silver and Gold jobs
return, over views named after the input tables. Tests run both and compare.

They share common table expressions that restate the Silver rules in SQL:
``fact_match`` (typed matches), ``sides`` (two rows per match) and the event
facts.
"""

# Typed matches: day-first dates with the 69/68 century pivot, trimmed integer
# scores, the MD5 match id, winner and draw flag.
FACT_MATCH_CTE = r"""
dated AS (
  SELECT m.*,
    CASE
      WHEN regexp_full_match(m."date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       AND CAST(split_part(m."date", '/', 3) AS INTEGER) >= 1
      THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(m."date", '/', 3) AS INTEGER),
             CAST(split_part(m."date", '/', 2) AS INTEGER), CAST(split_part(m."date", '/', 1) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(m."date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
      THEN TRY_CAST(printf('%04d-%02d-%02d',
             CAST(split_part(m."date", '/', 3) AS INTEGER)
               + CASE WHEN CAST(split_part(m."date", '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END,
             CAST(split_part(m."date", '/', 2) AS INTEGER), CAST(split_part(m."date", '/', 1) AS INTEGER)) AS DATE)
    END AS match_date,
    CASE WHEN regexp_full_match(trim(m.goals.home, ' '), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(m.goals.home, ' ') AS INTEGER) END AS home_score,
    CASE WHEN regexp_full_match(trim(m.goals.away, ' '), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(m.goals.away, ' ') AS INTEGER) END AS away_score
  FROM match_records m
),
keyed AS (
  SELECT d.*,
    md5(concat_ws('_', CAST(d.season AS VARCHAR), CAST(d."round" AS VARCHAR), d.clubs.home, d.clubs.away,
        strftime(d.match_date, '%Y-%m-%d'))) AS match_id
  FROM dated d
),
fact_match AS (
  SELECT match_id, season, "round", match_date, hour, clubs.home AS home, clubs.away AS away,
    home_score, away_score,
    CASE WHEN home_score > away_score THEN clubs.home WHEN home_score < away_score THEN clubs.away ELSE 'DRAW' END AS winner,
    home_score = away_score AS is_draw,
    stadium, coach.home AS home_coach, coach.away AS away_coach,
    formation.home AS home_formation, formation.away AS away_formation, _source_file, _ingestion_date
  FROM keyed
),
sides AS (
  SELECT match_id, season, "round", 'HOME' AS side, home AS club, away AS opponent, home_coach AS coach,
    home_formation AS formation, home_score AS goals_for, away_score AS goals_against FROM fact_match
  UNION ALL
  SELECT match_id, season, "round", 'AWAY', away, home, away_coach, away_formation, away_score, home_score FROM fact_match
),
scored_sides AS (
  SELECT *,
    CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
    CASE WHEN goals_for > goals_against THEN 1 ELSE 0 END AS win,
    CASE WHEN goals_for = goals_against THEN 1 ELSE 0 END AS draw,
    CASE WHEN goals_for < goals_against THEN 1 ELSE 0 END AS loss
  FROM sides
)
"""

# Goal events: one row per listed minute of a non-blank scorer.
FACT_GOAL_CTE = r"""
goal_lists AS (
  SELECT match_id, season, "round", match_date, clubs.home AS club, clubs.away AS opponent, TRUE AS is_home,
    UNNEST(goalsPlayer.home) AS scorer FROM keyed
  UNION ALL
  SELECT match_id, season, "round", match_date, clubs.away, clubs.home, FALSE, UNNEST(goalsPlayer.away) FROM keyed
),
fact_goal AS (
  SELECT match_id, season, "round", match_date, club, opponent, is_home, scorer.player AS player,
    UNNEST(scorer.gols) AS minute
  FROM goal_lists
  WHERE scorer.player IS NOT NULL AND trim(scorer.player, ' ') <> ''
)
"""

# Card events: side x colour lists.
FACT_CARD_CTE = r"""
card_lists AS (
  SELECT match_id, season, "round", match_date, clubs.home AS club, clubs.away AS opponent, TRUE AS is_home,
    'YELLOW' AS color, UNNEST(cards.home.yellow) AS card FROM keyed
  UNION ALL
  SELECT match_id, season, "round", match_date, clubs.home, clubs.away, TRUE, 'RED', UNNEST(cards.home.red) FROM keyed
  UNION ALL
  SELECT match_id, season, "round", match_date, clubs.away, clubs.home, FALSE, 'YELLOW', UNNEST(cards.away.yellow) FROM keyed
  UNION ALL
  SELECT match_id, season, "round", match_date, clubs.away, clubs.home, FALSE, 'RED', UNNEST(cards.away.red) FROM keyed
),
fact_card AS (
  SELECT match_id, season, "round", match_date, club, opponent, is_home, card.player AS player, color,
    card.position AS position, card.number AS shirt_number, card.time AS minute
  FROM card_lists
  WHERE card.player IS NOT NULL AND trim(card.player, ' ') <> ''
)
"""

FACT_STAT_CTE = r"""
stat_lists AS (
  SELECT match_id, season, "round", match_date, UNNEST(stats) AS s FROM keyed
),
fact_stat AS (
  SELECT match_id, season, "round", match_date, s.stat AS stat, s.home AS home_value, s.away AS away_value
  FROM stat_lists WHERE s.stat IS NOT NULL AND trim(s.stat, ' ') <> ''
)
"""

ALL_CTES = "WITH " + ",".join([FACT_MATCH_CTE, FACT_GOAL_CTE, FACT_CARD_CTE, FACT_STAT_CTE])


def _standings(source: str) -> str:
    return f"""
totals AS (
  SELECT season, club, SUM(points)::BIGINT AS points, COUNT(*)::BIGINT AS games, SUM(win)::BIGINT AS wins,
    SUM(draw)::BIGINT AS draws, SUM(loss)::BIGINT AS losses, SUM(goals_for)::BIGINT AS goals_for,
    SUM(goals_against)::BIGINT AS goals_against
  FROM {source} GROUP BY season, club
)
SELECT season,
  CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST, wins DESC NULLS LAST,
    goals_for - goals_against DESC NULLS LAST, goals_for DESC NULLS LAST) AS INTEGER) AS rank,
  club, points, games, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_diff,
  ROUND(points / (games * 3) * 100, 2) AS points_pct
FROM totals
"""


FACT_MATCH_SQL = ALL_CTES + """
SELECT *, 'silver_fact_match' AS _stage, CAST(now() AS TIMESTAMP) AS _processed_date FROM fact_match"""
FACT_GOAL_SQL = ALL_CTES + "SELECT * FROM fact_goal"
FACT_CARD_SQL = ALL_CTES + "SELECT * FROM fact_card"
FACT_STAT_SQL = ALL_CTES + "SELECT * FROM fact_stat"
MATCH_SIDES_SQL = ALL_CTES + """
SELECT match_id, season, "round", side, club, opponent, coach, goals_for, goals_against, points, win, draw, loss
FROM scored_sides"""
DIM_CLUB_SQL = ALL_CTES + """
SELECT DISTINCT club, md5(upper(trim(club, ' '))) AS club_id
FROM (SELECT home AS club FROM fact_match UNION ALL SELECT away FROM fact_match)"""
DIM_STADIUM_SQL = ALL_CTES + """
SELECT DISTINCT stadium, md5(upper(trim(stadium, ' '))) AS stadium_id
FROM fact_match WHERE stadium IS NOT NULL AND trim(stadium, ' ') <> ''"""
DIM_PLAYER_SQL = ALL_CTES + """
SELECT DISTINCT player, club, md5(concat_ws('_', upper(trim(player, ' ')), upper(trim(club, ' ')))) AS player_id
FROM (SELECT player, club FROM fact_goal UNION ALL SELECT player, club FROM fact_card)"""
STANDINGS_SQL = ALL_CTES + "," + _standings("scored_sides")
STANDINGS_PLAYED_ONLY_SQL = ALL_CTES + ", played AS (SELECT * FROM scored_sides WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL)," + _standings("played")
HOME_AWAY_RECORD_SQL = ALL_CTES + """
SELECT season, club, side, SUM(points)::BIGINT AS points, COUNT(*)::BIGINT AS games,
  ROUND(SUM(points) / (COUNT(*) * 3) * 100, 2) AS points_pct
FROM scored_sides GROUP BY season, club, side"""
COACH_RECORD_SQL = ALL_CTES + """
SELECT season, club, coach, SUM(points)::BIGINT AS points, COUNT(*)::BIGINT AS games,
  ROUND(SUM(points) / (COUNT(*) * 3) * 100, 2) AS points_pct
FROM scored_sides WHERE coach IS NOT NULL AND trim(coach, ' ') <> '' GROUP BY season, club, coach"""
SCORER_RANKING_SQL = ALL_CTES + """,
per AS (SELECT player, club, COUNT(*)::BIGINT AS goals, COUNT(DISTINCT match_id)::BIGINT AS matches_scored
        FROM fact_goal GROUP BY player, club)
SELECT CAST(DENSE_RANK() OVER (ORDER BY goals DESC) AS INTEGER) AS rank, player, club, goals, matches_scored FROM per"""
GOAL_TREND_SQL = ALL_CTES + """
SELECT season, COUNT(*)::BIGINT AS matches, SUM(home_score + away_score)::BIGINT AS goals,
  ROUND(AVG(home_score + away_score), 2) AS goals_per_match,
  COUNT(*) FILTER (WHERE NOT coalesce(is_draw, FALSE))::BIGINT AS matches_with_winner
FROM fact_match GROUP BY season"""
STAT_AVERAGES_SQL = ALL_CTES + r""",
vals AS (
  SELECT season, stat, 'HOME' AS side, trim(replace(home_value, '%', ''), ' ') AS t FROM fact_stat
  UNION ALL
  SELECT season, stat, 'AWAY', trim(replace(away_value, '%', ''), ' ') FROM fact_stat
)
SELECT season, stat, side, ROUND(AVG(CAST(t AS DOUBLE)), 2) AS mean
FROM vals WHERE regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
GROUP BY season, stat, side"""
CARDS_BY_CLUB_SQL = ALL_CTES + """
SELECT season, club, COUNT(*) FILTER (WHERE color = 'YELLOW')::BIGINT AS yellow_cards,
  COUNT(*) FILTER (WHERE color = 'RED')::BIGINT AS red_cards
FROM fact_card GROUP BY season, club"""

_DIGIT_MINUTE = r"""
CASE WHEN minute IS NOT NULL AND trim(minute, ' ') <> '' AND regexp_replace(minute, '[^0-9]', '', 'g') <> ''
  THEN TRY_CAST(regexp_replace(minute, '[^0-9]', '', 'g') AS HUGEINT) END"""


def _bucket(v: str) -> str:
    return f"""CASE WHEN {v} <= 15 THEN '0-15' WHEN {v} <= 30 THEN '16-30' WHEN {v} <= 45 THEN '31-45'
  WHEN {v} <= 60 THEN '46-60' WHEN {v} <= 75 THEN '61-75' WHEN {v} <= 90 THEN '76-90'
  WHEN {v} <= 120 THEN '90+' END"""


GOALS_BY_INTERVAL_SQL = ALL_CTES + f""",
mins AS (SELECT {_DIGIT_MINUTE} AS v FROM fact_goal)
SELECT {_bucket('v')} AS bucket, COUNT(*)::BIGINT AS goals FROM mins WHERE v <= 120 GROUP BY 1"""
GOALS_BY_INTERVAL_FOLDED_SQL = ALL_CTES + f""",
mins AS (
  SELECT CASE WHEN regexp_full_match(minute, '([0-9]+)\\+([0-9]+)''?')
    THEN CASE WHEN TRY_CAST(regexp_extract(minute, '^([0-9]+)', 1) AS HUGEINT) = 90 THEN 91
              ELSE TRY_CAST(regexp_extract(minute, '^([0-9]+)', 1) AS HUGEINT) END
    ELSE {_DIGIT_MINUTE} END AS v
  FROM fact_goal
)
SELECT {_bucket('v')} AS bucket, COUNT(*)::BIGINT AS goals FROM mins WHERE v <= 120 GROUP BY 1"""

_SCORERS = """,
per_scorer AS (SELECT player, club, COUNT(*)::BIGINT AS goals, COUNT(DISTINCT match_id)::BIGINT AS matches_scored
               FROM fact_goal GROUP BY player, club),
ranked_scorers AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY goals DESC) AS INTEGER) AS rank, * FROM per_scorer)
"""
_STANDINGS_CTE = ", standings AS (WITH " + _standings("scored_sides").strip() + ")"

TOP_SCORERS_SQL = ALL_CTES + _SCORERS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY goals DESC, player ASC NULLS LAST, club ASC NULLS LAST) AS INTEGER) AS position,
  rank, player, club, goals, matches_scored
FROM ranked_scorers ORDER BY position LIMIT 10"""
SEASON_CHAMPIONS_SQL = ALL_CTES + _STANDINGS_CTE + """
SELECT season, club, points, games, wins, goal_diff, points_pct FROM standings WHERE rank = 1"""
TITLE_COUNTS_SQL = ALL_CTES + _STANDINGS_CTE + """
SELECT club, COUNT(*)::BIGINT AS titles FROM standings WHERE rank = 1 GROUP BY club"""
HOME_ADVANTAGE_SQL = ALL_CTES + """,
record AS (SELECT season, club, side, ROUND(SUM(points) / (COUNT(*) * 3) * 100, 2) AS points_pct
           FROM scored_sides GROUP BY season, club, side)
SELECT side, AVG(points_pct) AS avg_points_pct FROM record GROUP BY side"""
LATEST_SEASON_TABLE_SQL = ALL_CTES + _STANDINGS_CTE + """
SELECT season, rank, club, points, games, wins, draws, losses, goal_diff, points_pct FROM standings
WHERE season = (SELECT MAX(season) FROM standings) ORDER BY rank, club NULLS LAST LIMIT 10"""
STANDINGS_HISTORY_SQL = ALL_CTES + _STANDINGS_CTE + """
SELECT season, rank, club, points FROM standings"""
SCORER_RANKING_BY_SEASON_SQL = ALL_CTES + """,
per AS (SELECT season, player, club, COUNT(*)::BIGINT AS goals, COUNT(DISTINCT match_id)::BIGINT AS matches_scored
        FROM fact_goal GROUP BY season, player, club)
SELECT season, CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY goals DESC) AS INTEGER) AS rank,
  player, club, goals, matches_scored FROM per"""
CARD_RATE_BY_CLUB_SQL = ALL_CTES + _STANDINGS_CTE + """,
cards AS (SELECT season, club, COUNT(*) FILTER (WHERE color = 'YELLOW')::BIGINT AS y,
            COUNT(*) FILTER (WHERE color = 'RED')::BIGINT AS r FROM fact_card GROUP BY season, club),
rated AS (
  SELECT s.season, s.club, s.games, COALESCE(c.y, 0)::BIGINT AS yellow_cards, COALESCE(c.r, 0)::BIGINT AS red_cards,
    (COALESCE(c.y, 0) + 3 * COALESCE(c.r, 0))::BIGINT AS card_points
  FROM standings s LEFT JOIN cards c ON s.season = c.season AND s.club IS NOT DISTINCT FROM c.club
)
SELECT season, club, games, yellow_cards, red_cards, card_points, ROUND(card_points / games, 3) AS cards_per_game,
  CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY ROUND(card_points / games, 3) DESC) AS INTEGER) AS rank
FROM rated"""
COACH_CAREER_RECORD_SQL = ALL_CTES + """
SELECT coach, COUNT(*)::BIGINT AS games, SUM(points)::BIGINT AS points,
  ROUND(SUM(points) / (COUNT(*) * 3) * 100, 2) AS points_pct, COUNT(DISTINCT club)::BIGINT AS clubs,
  COUNT(DISTINCT season)::BIGINT AS seasons, MIN(season) AS first_season, MAX(season) AS last_season
FROM scored_sides WHERE coach IS NOT NULL AND trim(coach, ' ') <> '' GROUP BY coach"""
HEAD_TO_HEAD_SQL = ALL_CTES + """
SELECT club, opponent, COUNT(*)::BIGINT AS games, SUM(win)::BIGINT AS wins, SUM(draw)::BIGINT AS draws,
  SUM(loss)::BIGINT AS losses, SUM(goals_for)::BIGINT AS goals_for, SUM(goals_against)::BIGINT AS goals_against
FROM scored_sides WHERE club IS NOT NULL AND opponent IS NOT NULL GROUP BY club, opponent"""
FORMATION_RECORD_SQL = ALL_CTES + """
SELECT season, formation, COUNT(*)::BIGINT AS games, SUM(win)::BIGINT AS wins, SUM(draw)::BIGINT AS draws,
  SUM(loss)::BIGINT AS losses, SUM(points)::BIGINT AS points, ROUND(SUM(points) / (COUNT(*) * 3) * 100, 2) AS points_pct
FROM scored_sides WHERE formation IS NOT NULL AND trim(formation, ' ') <> '' GROUP BY season, formation"""
HOME_ADVANTAGE_BY_SEASON_SQL = ALL_CTES + """
SELECT season, COUNT(*)::BIGINT AS played,
  ROUND(100 * (COUNT(*) FILTER (WHERE home_score > away_score) / COUNT(*)), 2) AS home_win_pct,
  ROUND(100 * (COUNT(*) FILTER (WHERE home_score = away_score) / COUNT(*)), 2) AS draw_pct,
  ROUND(100 * (COUNT(*) FILTER (WHERE home_score < away_score) / COUNT(*)), 2) AS away_win_pct,
  ROUND(AVG(home_score), 3) AS home_goals_avg, ROUND(AVG(away_score), 3) AS away_goals_avg
FROM fact_match WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY season"""
STADIUM_USAGE_SQL = ALL_CTES + """
SELECT season, stadium, COUNT(*)::BIGINT AS matches, COUNT(DISTINCT home)::BIGINT AS home_clubs,
  SUM(home_score + away_score)::BIGINT AS goals, MIN(match_date) AS first_date, MAX(match_date) AS last_date
FROM fact_match WHERE stadium IS NOT NULL AND trim(stadium, ' ') <> '' GROUP BY season, stadium"""

SCORE_EVENT_MISMATCHES_SQL = ALL_CTES + """,
events AS (
  SELECT k.match_id, k.season, k."round", k.clubs.home AS home, k.clubs.away AS away, k.home_score, k.away_score,
    (SELECT COALESCE(SUM(COALESCE(len(s.gols), 0)), 0) FROM (SELECT UNNEST(k.goalsPlayer.home) AS s)
       WHERE s.player IS NOT NULL AND trim(s.player, ' ') <> '')::BIGINT AS home_goal_events,
    (SELECT COALESCE(SUM(COALESCE(len(s.gols), 0)), 0) FROM (SELECT UNNEST(k.goalsPlayer.away) AS s)
       WHERE s.player IS NOT NULL AND trim(s.player, ' ') <> '')::BIGINT AS away_goal_events
  FROM keyed k WHERE k.home_score IS NOT NULL AND k.away_score IS NOT NULL
)
SELECT DISTINCT * FROM events WHERE home_goal_events <> home_score OR away_goal_events <> away_score"""

BRONZE_FILE_SUMMARY_SQL = ALL_CTES + """,
firsts AS (SELECT _source_file, MIN(_ingestion_date) AS first_ingested FROM match_records GROUP BY 1),
dist AS (SELECT _source_file, COUNT(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM match_records) GROUP BY 1)
SELECT m._source_file, COUNT(*)::BIGINT AS rows, d.distinct_rows, COUNT(DISTINCT m."round")::BIGINT AS rounds,
  MIN(m.season) AS season_min, MAX(m.season) AS season_max,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(COALESCE(trim(m.goals.home, ' '), ''), '[+-]?[0-9]+')
                      OR NOT regexp_full_match(COALESCE(trim(m.goals.away, ' '), ''), '[+-]?[0-9]+')
                      OR TRY_CAST(trim(m.goals.home, ' ') AS INTEGER) IS NULL
                      OR TRY_CAST(trim(m.goals.away, ' ') AS INTEGER) IS NULL)::BIGINT AS unplayed,
  MIN(m._ingestion_date) AS first_ingested, MAX(m._ingestion_date) AS last_ingested,
  COUNT(*) FILTER (WHERE m._ingestion_date > f.first_ingested + INTERVAL 1 DAY)::BIGINT AS late_rows
FROM match_records m JOIN firsts f USING (_source_file) JOIN dist d USING (_source_file)
GROUP BY m._source_file, d.distinct_rows"""

SILVER_INTEGRITY_REPORT_SQL = ALL_CTES + """,
ids AS (SELECT DISTINCT match_id FROM fact_match),
goal_counts AS (SELECT match_id, COUNT(*) AS n FROM fact_goal GROUP BY 1),
scored AS (SELECT DISTINCT match_id, home_score + away_score AS total FROM fact_match
           WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT 'orphan_goals' AS check_name, (SELECT COUNT(*) FROM fact_goal WHERE match_id NOT IN (SELECT match_id FROM ids))::BIGINT AS violations
UNION ALL SELECT 'orphan_cards', (SELECT COUNT(*) FROM fact_card WHERE match_id NOT IN (SELECT match_id FROM ids))::BIGINT
UNION ALL SELECT 'orphan_stats', (SELECT COUNT(*) FROM fact_stat WHERE match_id NOT IN (SELECT match_id FROM ids))::BIGINT
UNION ALL SELECT 'duplicate_matches', ((SELECT COUNT(*) FROM fact_match)
   - (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (_ingestion_date), _ingestion_date FROM fact_match)))::BIGINT
UNION ALL SELECT 'null_dates', (SELECT COUNT(*) FROM fact_match WHERE match_date IS NULL)::BIGINT
UNION ALL SELECT 'null_scores', (SELECT COUNT(*) FROM fact_match WHERE home_score IS NULL OR away_score IS NULL)::BIGINT
UNION ALL SELECT 'blank_clubs', (SELECT COUNT(*) FROM fact_match WHERE home IS NULL OR trim(home, ' ') = ''
                                  OR away IS NULL OR trim(away, ' ') = '')::BIGINT
UNION ALL SELECT 'score_goal_mismatch', (SELECT COUNT(DISTINCT s.match_id) FROM scored s LEFT JOIN goal_counts g USING (match_id)
                                         WHERE s.total <> COALESCE(g.n, 0))::BIGINT"""

PARSE_DAY_FIRST_DATES_SQL = ALL_CTES + """
SELECT DISTINCT "date", match_date FROM dated"""
COERCE_INTEGER_COLUMNS_SQL = r"""
WITH vals AS (
  SELECT DISTINCT 'goals.home' AS column_name, goals.home AS value FROM match_records
  UNION SELECT DISTINCT 'goals.away', goals.away FROM match_records
  UNION SELECT DISTINCT 'card.number', c.number FROM (
    SELECT UNNEST(cards.home.yellow) AS c FROM match_records UNION ALL SELECT UNNEST(cards.home.red) FROM match_records
    UNION ALL SELECT UNNEST(cards.away.yellow) FROM match_records UNION ALL SELECT UNNEST(cards.away.red) FROM match_records)
)
SELECT column_name, value,
  CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
    THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS BIGINT) END AS value_int
FROM vals"""
COERCE_DECIMAL_COLUMNS_SQL = r"""
WITH vals AS (
  SELECT DISTINCT v AS value FROM (
    SELECT UNNEST(stats).home AS v FROM match_records UNION ALL SELECT UNNEST(stats).away FROM match_records)
), cleaned AS (
  SELECT value, regexp_replace(replace(replace(value, '%', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS t FROM vals
)
SELECT value, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS value_num
FROM cleaned"""

_LOG = """
WITH log AS (SELECT DISTINCT * FROM audit_records),
typed AS (
  SELECT execution_id, stage, task_name, TRY_CAST(start_time AS TIMESTAMP) AS start_time,
    TRY_CAST(end_time AS TIMESTAMP) AS end_time, status, records_processed, source_path, target_path, message,
    TRY_CAST(_log_time AS TIMESTAMP) AS log_time, _log_time
  FROM log
)
"""
RUN_HISTORY_SQL = """
SELECT execution_id, stage, task_name, TRY_CAST(start_time AS TIMESTAMP) AS start_time,
  TRY_CAST(end_time AS TIMESTAMP) AS end_time, status, records_processed, source_path, target_path, message,
  TRY_CAST(_log_time AS TIMESTAMP) AS log_time
FROM audit_records"""
RUN_SUMMARY_SQL = _LOG + """
SELECT execution_id, COUNT(DISTINCT stage)::BIGINT AS stages,
  CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED' ELSE 'SUCCESS' END AS status,
  MIN(start_time) AS started, MAX(end_time) AS ended,
  date_diff('microsecond', MIN(start_time), MAX(end_time)) / 1e6 AS duration_s,
  SUM(records_processed)::BIGINT AS records,
  arg_min(stage, log_time) FILTER (WHERE status = 'FAILED') AS failed_stage
FROM typed GROUP BY execution_id"""
FAILED_STAGE_REPORT_SQL = _LOG + """,
failed AS (
  SELECT *, CASE WHEN message IS NULL THEN 'UNKNOWN' WHEN strpos(message, ':') = 0 THEN message
                 ELSE substr(message, 1, strpos(message, ':') - 1) END AS error_type
  FROM typed WHERE status = 'FAILED'
),
latest AS (
  SELECT stage, error_type, message, ROW_NUMBER() OVER (PARTITION BY stage, error_type
    ORDER BY log_time DESC NULLS LAST, message DESC NULLS LAST) AS rn FROM failed
)
SELECT f.stage, f.error_type, COUNT(*)::BIGINT AS failures, COUNT(DISTINCT execution_id)::BIGINT AS runs,
  MAX(log_time) AS last_seen, ANY_VALUE(l.message) AS last_message
FROM failed f JOIN latest l ON l.stage = f.stage AND l.error_type = f.error_type AND l.rn = 1
GROUP BY f.stage, f.error_type"""
STAGE_DURATION_SUMMARY_SQL = _LOG + """,
d AS (SELECT stage, status, date_diff('microsecond', start_time, end_time) / 1e6 AS duration FROM typed),
ranked AS (
  SELECT stage, duration, ROW_NUMBER() OVER (PARTITION BY stage ORDER BY duration) AS rn,
    COUNT(*) OVER (PARTITION BY stage) AS n FROM d WHERE duration IS NOT NULL
),
p AS (SELECT stage, MIN(duration) FILTER (WHERE rn >= CEIL(n * 0.5)) AS p50_s,
             MIN(duration) FILTER (WHERE rn >= CEIL(n * 0.95)) AS p95_s FROM ranked GROUP BY stage)
SELECT d.stage, COUNT(*)::BIGINT AS runs, COUNT(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
  ANY_VALUE(p.p50_s) AS p50_s, ANY_VALUE(p.p95_s) AS p95_s, AVG(duration) AS mean_s
FROM d LEFT JOIN p USING (stage) GROUP BY d.stage"""
RESUME_FAILED_RUNS_SQL = _LOG + """,
per AS (
  SELECT execution_id,
    MAX(CASE WHEN status = 'SUCCESS' AND stage = 'bronze' THEN 1 ELSE 0 END) AS b,
    MAX(CASE WHEN status = 'SUCCESS' AND stage = 'silver' THEN 1 ELSE 0 END) AS s,
    MAX(CASE WHEN status = 'SUCCESS' AND stage = 'gold' THEN 1 ELSE 0 END) AS g,
    MAX(CASE WHEN status = 'SUCCESS' AND stage = 'security' THEN 1 ELSE 0 END) AS x,
    arg_max(_log_time, log_time) AS last_log_time
  FROM typed GROUP BY execution_id
),
todo AS (
  SELECT execution_id, last_log_time,
    CASE WHEN b = 0 THEN 'bronze' WHEN s = 0 THEN 'silver' WHEN g = 0 THEN 'gold' ELSE 'security' END AS resume_stage,
    CAST(CASE WHEN b = 0 THEN 0 WHEN s = 0 THEN 1 WHEN g = 0 THEN 2 ELSE 3 END AS INTEGER) AS done_stages
  FROM per WHERE x = 0
),
msgs AS (
  SELECT execution_id, stage, message, ROW_NUMBER() OVER (PARTITION BY execution_id, stage
    ORDER BY log_time DESC NULLS LAST, message DESC NULLS LAST) AS rn
  FROM typed WHERE status = 'FAILED'
)
SELECT t.execution_id, t.resume_stage, t.done_stages, m.message AS failed_message, t.last_log_time
FROM todo t LEFT JOIN msgs m ON m.execution_id = t.execution_id AND m.stage = t.resume_stage AND m.rn = 1"""

# The salt that the statements about protected tables assume.
EXAMPLE_SALT = "pitchlake-example-salt"
_TOKEN = f"sha256(concat_ws('|', '{EXAMPLE_SALT}', {{}}))"
PROTECTED_MATCHES_SQL = ALL_CTES + f"""
SELECT match_id, season, "round", match_date, {_TOKEN.format('home')} AS home_token,
  {_TOKEN.format('away')} AS away_token, home_score, away_score,
  CASE WHEN length(home_coach) > 0 THEN substr(home_coach, 1, 1) || '***' END AS home_coach_masked,
  CASE WHEN length(away_coach) > 0 THEN substr(away_coach, 1, 1) || '***' END AS away_coach_masked,
  CAST(now() AS TIMESTAMP) AS protected_at
FROM fact_match"""
PROTECTED_PLAYERS_SQL = ALL_CTES + f""",
dim AS (SELECT DISTINCT player, club, md5(concat_ws('_', upper(trim(player, ' ')), upper(trim(club, ' ')))) AS player_id
        FROM (SELECT player, club FROM fact_goal UNION ALL SELECT player, club FROM fact_card))
SELECT {_TOKEN.format('player_id')} AS player_token,
  CASE WHEN length(player) > 0 THEN substr(player, 1, 1) || '***' END AS masked_name,
  {_TOKEN.format('club')} AS club_token, CAST(now() AS TIMESTAMP) AS source_processed_at, CAST(now() AS TIMESTAMP) AS protected_at
FROM dim"""

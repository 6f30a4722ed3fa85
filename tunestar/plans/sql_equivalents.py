"""SQL statements that state what the DataFrame jobs return.

Each constant is a standalone query in portable analytic SQL (written for
DuckDB) over the raw tables registered as views under their own names
(``song_files``, ``listen_log``, ``known_*``). They spell the semantics out the
direct way -- window functions for "last in arrival order", the fan-out join
itself for fact counts -- so a test can check the distributed plans, which
compute the same results differently, against them on small inputs.
"""

from __future__ import annotations

# Shared definitions: the star built from one load, spelled out directly.
STAR_CTES = """
WITH
plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file DESC, src_line DESC) AS rn
    FROM song_files WHERE song_id IS NOT NULL) WHERE rn = 1),
songs AS (SELECT song_id, title, artist_id, year, duration FROM kept),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file DESC, src_line DESC) AS rn2
    FROM kept WHERE artist_id IS NOT NULL) WHERE rn2 = 1),
time AS (
  SELECT start_time,
         CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day,
         CAST(week(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month,
         CAST(year(start_time) AS INTEGER) AS year,
         CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
  FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM plays WHERE ts IS NOT NULL)),
users AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
           gender, level,
           row_number() OVER (PARTITION BY CAST(userId AS BIGINT)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM plays
    WHERE userId IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
      AND gender IS NOT NULL AND level IS NOT NULL AND userId <> '') WHERE rn = 1),
facts AS (
  SELECT p.src_file, p.src_line,
         make_timestamp(p.ts * 1000) AS start_time,
         CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS BIGINT) END AS user_id,
         p.level, s.song_id, a.artist_id,
         CAST(p.sessionId AS VARCHAR) AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p
  LEFT JOIN songs s ON p.song = s.title AND p.length <= s.duration
  LEFT JOIN artists a ON p.artist = a.name)
"""

# Listening plays: plays with a time and a decimal-integer user id.
_LISTENING = """
WITH lp AS (
  SELECT *, CAST(userId AS BIGINT) AS user_id, make_timestamp(ts * 1000) AS t
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
    AND regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
"""

DIM_SONGS_SQL = STAR_CTES + "SELECT * FROM songs"
DIM_ARTISTS_SQL = STAR_CTES + "SELECT * FROM artists"
DIM_TIME_SQL = STAR_CTES + "SELECT * FROM time"
DIM_USERS_SQL = STAR_CTES + "SELECT * FROM users"

FACT_ROWS_SQL = STAR_CTES + """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM facts
"""

# Facts are numbered by the arrival of their play, then by their matches.
FACT_SONGPLAYS_SQL = STAR_CTES + """
SELECT row_number() OVER (ORDER BY src_file, src_line, song_id NULLS FIRST, artist_id NULLS FIRST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM facts
"""

RESOLVED_PLAYS_SQL = f"SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"

MOST_ACTIVE_USERS_SQL = STAR_CTES + """
SELECT f.user_id, u.first_name || ' ' || u.last_name AS full_name, u.gender, f.location,
       count(*) AS plays
FROM facts f JOIN users u ON f.user_id = u.user_id AND f.level = u.level
GROUP BY 1, 2, 3, 4
ORDER BY plays DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST
LIMIT 10
"""

MOST_ACTIVE_USERS_ANY_LEVEL_SQL = STAR_CTES + """
SELECT f.user_id, u.first_name || ' ' || u.last_name AS full_name, u.gender, f.location,
       count(*) AS plays
FROM facts f JOIN users u ON f.user_id = u.user_id
GROUP BY 1, 2, 3, 4
ORDER BY plays DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST
LIMIT 10
"""

PLAYS_BY_WEEKDAY_SQL = STAR_CTES + """
SELECT t.weekday, count(*) AS plays FROM facts f JOIN time t ON f.start_time = t.start_time
GROUP BY 1 ORDER BY plays DESC, weekday
"""

TOP_HOURS_SQL = STAR_CTES + """
SELECT t.hour, count(*) AS plays FROM facts f JOIN time t ON f.start_time = t.start_time
GROUP BY 1 ORDER BY plays DESC, hour LIMIT 10
"""

WEEKDAY_HOUR_GRID_SQL = STAR_CTES + """
SELECT t.weekday, t.hour, count(*) AS plays FROM facts f JOIN time t ON f.start_time = t.start_time
GROUP BY 1, 2
"""

PLAYS_BY_WEEK_LEVEL_SQL = STAR_CTES + """
SELECT t.year, t.week, f.level, count(*) AS plays
FROM facts f JOIN time t ON f.start_time = t.start_time GROUP BY 1, 2, 3
"""

USERS_BY_GENDER_SQL = STAR_CTES + "SELECT gender, count(*) AS users FROM users GROUP BY 1"

PLAYS_BY_DAY_SQL = STAR_CTES + """
SELECT d.play_date, d.plays, f.facts FROM
  (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays
   FROM plays WHERE ts IS NOT NULL GROUP BY 1) d
  JOIN (SELECT CAST(start_time AS DATE) AS play_date, count(*) AS facts
        FROM facts WHERE start_time IS NOT NULL GROUP BY 1) f USING (play_date)
"""

TOP_SONGS_SQL = STAR_CTES + """
SELECT f.song_id, s.title, count(*) AS plays
FROM facts f JOIN songs s USING (song_id)
GROUP BY 1, 2 ORDER BY plays DESC, song_id LIMIT 10
"""

TOP_ARTISTS_SQL = STAR_CTES + """
SELECT f.artist_id, a.name, count(*) AS plays
FROM facts f JOIN artists a USING (artist_id)
GROUP BY 1, 2 ORDER BY plays DESC, artist_id LIMIT 10
"""

_PER_PLAY = """,
per_play AS (
  SELECT p.*,
    (SELECT count(*) FROM songs s WHERE s.title = p.song AND p.length <= s.duration) AS n_songs,
    (SELECT count(*) FROM artists a WHERE a.name = p.artist) AS n_artists
  FROM plays p)
"""

MATCH_OUTCOMES_SQL = STAR_CTES + _PER_PLAY + """
SELECT n_songs > 0 AS song_matched, n_artists > 0 AS artist_matched, count(*) AS plays
FROM per_play GROUP BY 1, 2
"""

FANOUT_REPORT_SQL = STAR_CTES + _PER_PLAY + """
SELECT CAST(greatest(n_songs, 1) * greatest(n_artists, 1) AS BIGINT) AS facts_per_play,
       count(*) AS plays
FROM per_play GROUP BY 1
"""

CHECK_RESOLVED_PLAYS_SQL = STAR_CTES + """
SELECT count(*) AS facts,
       count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) AS resolved,
       count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) > 0 AS ok
FROM facts
"""

AMBIGUOUS_ARTIST_NAMES_SQL = STAR_CTES + """
SELECT name, count(*) AS artists FROM artists WHERE name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

CATALOG_RECORD_CONFLICTS_SQL = """
SELECT song_id, count(*) AS records,
       count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                       artist_name, title, duration, year)) AS versions
FROM song_files WHERE song_id IS NOT NULL
GROUP BY 1 HAVING versions >= 2
"""

COUNT_DISTINCT_ARTISTS_SQL = STAR_CTES + """
SELECT (SELECT count(DISTINCT artist_id) FROM song_files) AS artists_in_records,
       (SELECT count(*) FROM artists) AS artists_kept
"""

DAILY_ACTIVE_USERS_SQL = _LISTENING + """
SELECT CAST(t AS DATE) AS play_date, count(DISTINCT user_id) AS users FROM lp GROUP BY 1
"""

USER_FIRST_LAST_SEEN_SQL = _LISTENING + """
SELECT user_id, min(t) AS first_play, max(t) AS last_play, count(*) AS plays,
       count(DISTINCT song) AS distinct_songs
FROM lp GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, CAST(userId AS BIGINT) AS user_id,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log
WHERE sessionId IS NOT NULL AND ts IS NOT NULL
  AND regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""

EVENTS_BY_PAGE_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, page, count(*) AS events
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LATE_EVENTS_REPORT_SQL = """
SELECT CAST(date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE),
                      TRY_CAST(NULLIF(regexp_extract(split_part(src_file, '/', -1),
                                                     '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')
                               AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS lines
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1
"""

REPEATED_PLAY_KEYS_SQL = """
SELECT CAST(sessionId AS VARCHAR) || '-' || CAST(ts AS VARCHAR) AS play_key, count(*) AS lines
FROM listen_log
WHERE page = 'NextSong' AND sessionId IS NOT NULL AND ts IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts, userId
                               ORDER BY src_file, src_line) AS rn
  FROM listen_log) WHERE rn = 1
"""

DROP_INCOMPLETE_PLAYS_SQL = """
SELECT src_file, src_line FROM listen_log
WHERE page = 'NextSong' AND userId <> ''
  AND artist IS NOT NULL AND auth IS NOT NULL AND firstName IS NOT NULL AND gender IS NOT NULL
  AND itemInSession IS NOT NULL AND lastName IS NOT NULL AND length IS NOT NULL
  AND NOT isnan(length) AND level IS NOT NULL AND location IS NOT NULL AND method IS NOT NULL
  AND registration IS NOT NULL AND NOT isnan(registration) AND sessionId IS NOT NULL
  AND song IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL AND userAgent IS NOT NULL
  AND userId IS NOT NULL
"""

USER_LEVEL_HISTORY_SQL = """
WITH ev AS (
  SELECT CAST(userId AS BIGINT) AS user_id, level, ts, src_file, src_line,
         lag(level) OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts, src_file, src_line) AS prev
  FROM listen_log
  WHERE ts IS NOT NULL AND level IS NOT NULL
    AND regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
starts AS (SELECT * FROM ev WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) * 1000)
         AS valid_to
FROM starts
"""

SCAN_JSON_TREE_SQL = """
SELECT 'song_data' AS source, count(DISTINCT src_file) AS files, count(*) AS records FROM song_files
UNION ALL
SELECT 'log_data', count(DISTINCT src_file), count(*) FROM listen_log
"""

FIRST_BY_KEY_SQL = STAR_CTES + """
SELECT * FROM (
  SELECT 'songs' AS table_name, CAST(row_number() OVER (ORDER BY song_id) AS INTEGER) AS rank,
         song_id AS key_value FROM songs)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'artists' AS table_name, CAST(row_number() OVER (ORDER BY artist_id) AS INTEGER) AS rank,
         artist_id AS key_value FROM artists)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'users' AS table_name, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS rank,
         CAST(user_id AS VARCHAR) AS key_value FROM users) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'time' AS table_name, CAST(row_number() OVER (ORDER BY start_time) AS INTEGER) AS rank,
         strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS key_value FROM time) WHERE rank <= 5
"""

FILL_MISSING_MARKER_SQL = STAR_CTES + """
SELECT artist_id, coalesce(name, 'NaN') AS name, coalesce(location, 'NaN') AS location,
       coalesce(latitude, 'NaN'::DOUBLE) AS latitude, coalesce(longitude, 'NaN'::DOUBLE) AS longitude
FROM artists
"""

LOOKUP_SONG_EXACT_SQL = STAR_CTES + """
SELECT p.src_file, p.src_line, s.song_id, s.artist_id
FROM plays p
JOIN (SELECT s.*, a.name FROM songs s JOIN artists a USING (artist_id)) s
  ON s.title = p.song AND s.name = p.artist AND s.duration = p.length
"""

# ------------------------------------------------------------------ merges

_BATCH_USERS = """
b AS (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level, src_file, src_line
  FROM listen_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND firstName IS NOT NULL
    AND lastName IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL AND userId <> ''),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file, src_line) AS rn FROM b)
  WHERE rn = 1),
lasts AS (
  SELECT user_id, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, src_line DESC) AS rn
    FROM b) WHERE rn = 1),
merged_users AS (
  SELECT coalesce(k.user_id, f.user_id) AS user_id,
         CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE f.firstName END AS first_name,
         CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE f.lastName END AS last_name,
         CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE f.gender END AS gender,
         CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE k.level END AS level
  FROM known_users k
  FULL OUTER JOIN firsts f ON k.user_id = f.user_id
  LEFT JOIN lasts l ON l.user_id = coalesce(k.user_id, f.user_id))
"""

UPSERT_USERS_SQL = "WITH " + _BATCH_USERS + "SELECT * FROM merged_users"

_NEW_SONGS = """
new_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
    FROM song_files WHERE song_id IS NOT NULL) f
  WHERE rn = 1 AND song_id NOT IN (SELECT song_id FROM known_songs)),
merged_songs AS (SELECT * FROM known_songs UNION ALL SELECT * FROM new_songs)
"""

INSERT_NEW_SONGS_SQL = "WITH " + _NEW_SONGS + "SELECT * FROM merged_songs"

_NEW_ARTISTS = """
new_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
    FROM song_files WHERE artist_id IS NOT NULL) f
  WHERE rn = 1 AND artist_id NOT IN (SELECT artist_id FROM known_artists)),
merged_artists AS (SELECT * FROM known_artists UNION ALL SELECT * FROM new_artists)
"""

INSERT_NEW_ARTISTS_SQL = "WITH " + _NEW_ARTISTS + "SELECT * FROM merged_artists"

INSERT_NEW_TIMES_SQL = STAR_CTES + """
SELECT * FROM known_times
UNION ALL
SELECT * FROM time WHERE start_time NOT IN (SELECT start_time FROM known_times)
"""

CHECK_REPLAY_SAFE_SQL = STAR_CTES + "," + _BATCH_USERS + "," + _NEW_SONGS + "," + _NEW_ARTISTS + """,
merged_times AS (
  SELECT * FROM known_times
  UNION ALL SELECT * FROM time WHERE start_time NOT IN (SELECT start_time FROM known_times))
SELECT 'songs' AS table_name, count(*) AS rows_after_first, count(*) AS rows_after_second,
       CAST(0 AS BIGINT) AS rows_changed FROM merged_songs
UNION ALL SELECT 'artists', count(*), count(*), 0 FROM merged_artists
UNION ALL SELECT 'time', count(*), count(*), 0 FROM merged_times
UNION ALL SELECT 'users', count(*), count(*), 0 FROM merged_users
"""

# -------------------------------------------------------- loads and checks

_STAR_COUNTS = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songplays', count(*) FROM facts
"""

# A group is written only when its tables pass their checks: keys unique and
# non-null, NOT NULL columns filled, and every play's user id an integer.
_GROUP_CHECKS = """,
catalog_bad AS (
  SELECT (SELECT count(*) FROM songs WHERE title IS NULL OR artist_id IS NULL OR duration IS NULL)
       + (SELECT count(*) FROM artists WHERE name IS NULL) AS n),
log_bad AS (
  SELECT (SELECT count(*) FROM facts WHERE start_time IS NULL OR user_id IS NULL)
       + (SELECT count(*) FROM plays WHERE userId IS NOT NULL
            AND NOT (regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL))
         AS n),
written AS (
  SELECT 'songs' AS table_name, (SELECT count(*) FROM songs) AS row_count, 'catalog' AS grp
  UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), 'catalog'
  UNION ALL SELECT 'time', (SELECT count(*) FROM time), 'log'
  UNION ALL SELECT 'users', (SELECT count(*) FROM users), 'log'
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM facts), 'log')
"""

# Row counts of a rebuild: the tables of each group that passed its checks.
RUN_ETL_SQL = STAR_CTES + _GROUP_CHECKS + """
SELECT table_name, row_count FROM written
WHERE (grp = 'catalog' AND (SELECT n FROM catalog_bad) = 0)
   OR (grp = 'log' AND (SELECT n FROM log_bad) = 0)
"""

LOAD_SONG_CATALOG_SQL = STAR_CTES + _GROUP_CHECKS + """
SELECT table_name, row_count FROM written
WHERE grp = 'catalog' AND (SELECT n FROM catalog_bad) = 0
"""

LOAD_ACTIVITY_LOG_SQL = STAR_CTES + _GROUP_CHECKS + """
SELECT table_name, row_count FROM written
WHERE grp = 'log' AND (SELECT n FROM log_bad) = 0
"""

LIST_TABLES_SQL = """
SELECT * FROM (VALUES ('songplays'), ('users'), ('songs'), ('artists'), ('time')) t(table_name)
"""

CHECK_PRIMARY_KEYS_SQL = STAR_CTES + """
SELECT 'songs' AS table_name, 'song_id' AS column_name, 'primary_key' AS rule,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT AS violations
FROM (SELECT song_id AS k, count(*) AS n FROM songs GROUP BY 1)
UNION ALL
SELECT 'artists', 'artist_id', 'primary_key', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT artist_id AS k, count(*) AS n FROM artists GROUP BY 1)
UNION ALL
SELECT 'time', 'start_time', 'primary_key', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT start_time AS k, count(*) AS n FROM time GROUP BY 1)
UNION ALL
SELECT 'users', 'user_id', 'primary_key', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT user_id AS k, count(*) AS n FROM users GROUP BY 1)
UNION ALL
SELECT 'songplays', 'songplay_id', 'primary_key', CAST(0 AS BIGINT)
"""

CHECK_NOT_NULL_SQL = STAR_CTES + """
SELECT 'songplays' AS table_name, 'start_time' AS column_name, 'not_null' AS rule,
       count(*) FILTER (WHERE start_time IS NULL) AS violations FROM facts
UNION ALL SELECT 'songplays', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM facts
UNION ALL SELECT 'users', 'first_name', 'not_null', count(*) FILTER (WHERE first_name IS NULL) FROM users
UNION ALL SELECT 'users', 'last_name', 'not_null', count(*) FILTER (WHERE last_name IS NULL) FROM users
UNION ALL SELECT 'songs', 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM songs
UNION ALL SELECT 'songs', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'duration', 'not_null', count(*) FILTER (WHERE duration IS NULL) FROM songs
UNION ALL SELECT 'artists', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM artists
"""

CHECK_TYPES_SQL = """
WITH declared(table_name, column_name, declared_type) AS (VALUES
  ('songplays', 'songplay_id', 'bigint'), ('songplays', 'start_time', 'timestamp_ntz'),
  ('songplays', 'user_id', 'bigint'), ('songplays', 'level', 'string'),
  ('songplays', 'song_id', 'string'), ('songplays', 'artist_id', 'string'),
  ('songplays', 'session_id', 'string'), ('songplays', 'location', 'string'),
  ('songplays', 'user_agent', 'string'),
  ('users', 'user_id', 'bigint'), ('users', 'first_name', 'string'),
  ('users', 'last_name', 'string'), ('users', 'gender', 'string'), ('users', 'level', 'string'),
  ('songs', 'song_id', 'string'), ('songs', 'title', 'string'), ('songs', 'artist_id', 'string'),
  ('songs', 'year', 'int'), ('songs', 'duration', 'double'),
  ('artists', 'artist_id', 'string'), ('artists', 'name', 'string'),
  ('artists', 'location', 'string'), ('artists', 'latitude', 'double'),
  ('artists', 'longitude', 'double'),
  ('time', 'start_time', 'timestamp_ntz'), ('time', 'hour', 'int'), ('time', 'day', 'int'),
  ('time', 'week', 'int'), ('time', 'month', 'int'), ('time', 'year', 'int'),
  ('time', 'weekday', 'int')),
bad AS (
  SELECT
    count(*) FILTER (WHERE page = 'NextSong' AND userId IS NOT NULL
                     AND NOT (regexp_full_match(userId, '[+-]?[0-9]+')
                              AND TRY_CAST(userId AS BIGINT) IS NOT NULL)) AS songplays,
    count(*) FILTER (WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
                     AND firstName IS NOT NULL AND lastName IS NOT NULL AND gender IS NOT NULL
                     AND level IS NOT NULL
                     AND NOT (regexp_full_match(userId, '[+-]?[0-9]+')
                              AND TRY_CAST(userId AS BIGINT) IS NOT NULL)) AS users
  FROM listen_log)
SELECT d.table_name, d.column_name, d.declared_type, d.declared_type AS actual_type,
       CASE WHEN d.column_name = 'user_id' AND d.table_name = 'songplays' THEN b.songplays
            WHEN d.column_name = 'user_id' AND d.table_name = 'users' THEN b.users
            ELSE 0 END::BIGINT AS violations
FROM declared d, bad b
"""

CHECK_APPEND_COLLISIONS_SQL = STAR_CTES + """,
u AS (
  SELECT 'songs' AS table_name, 'song_id' AS column_name, song_id AS k FROM known_songs
  UNION ALL SELECT 'songs', 'song_id', song_id FROM songs
  UNION ALL SELECT 'artists', 'artist_id', artist_id FROM known_artists
  UNION ALL SELECT 'artists', 'artist_id', artist_id FROM artists
  UNION ALL SELECT 'time', 'start_time', CAST(start_time AS VARCHAR) FROM known_times
  UNION ALL SELECT 'time', 'start_time', CAST(start_time AS VARCHAR) FROM time
  UNION ALL SELECT 'users', 'user_id', CAST(user_id AS VARCHAR) FROM known_users
  UNION ALL SELECT 'users', 'user_id', CAST(user_id AS VARCHAR) FROM users
  UNION ALL SELECT 'songplays', 'songplay_id', CAST(songplay_id AS VARCHAR) FROM known_plays
  UNION ALL SELECT 'songplays', 'songplay_id', CAST(row_number() OVER () AS VARCHAR) FROM facts),
g AS (SELECT table_name, column_name, k, count(*) AS n FROM u GROUP BY ALL)
SELECT table_name, column_name,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT AS violations
FROM g GROUP BY 1, 2
"""

EXPORT_STAR_DELIMITED_SQL = STAR_CTES + """
SELECT table_name, row_count AS rows_written, row_count AS rows_read,
       CAST(0 AS BIGINT) AS rows_differing
FROM (""" + _STAR_COUNTS + ")"

STREAM_DEDUP_EVENTS_SQL = DEDUP_EVENTS_SQL

STREAM_PLAYS_PER_HOUR_SQL = """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS window_start, count(*) AS plays
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

STREAM_USER_UPSERTS_SQL = UPSERT_USERS_SQL

# ------------------------------------------------------- operator-level views

READ_SONG_CATALOG_SQL = "SELECT * FROM song_files"
READ_ACTIVITY_LOG_SQL = "SELECT * FROM listen_log"
UNION_BATCHES_SQL = "SELECT * FROM song_files UNION ALL BY NAME SELECT * FROM listen_log"
FILTER_PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"
PROJECT_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_files"
PROJECT_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_files
"""
PROJECT_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""
DROP_INCOMPLETE_USERS_SQL = """
SELECT src_file, src_line, userId, firstName, lastName, gender, level FROM listen_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND firstName IS NOT NULL
  AND lastName IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL
"""
DROP_BLANK_USER_IDS_SQL = DROP_INCOMPLETE_USERS_SQL + " AND userId <> ''"
MATCH_SONG_SQL = STAR_CTES + """
SELECT p.src_file, p.src_line, s.song_id
FROM plays p LEFT JOIN songs s ON p.song = s.title AND p.length <= s.duration
"""
MATCH_ARTIST_SQL = STAR_CTES + """
SELECT p.src_file, p.src_line, a.artist_id FROM plays p LEFT JOIN artists a ON p.artist = a.name
"""
JOIN_PLAYS_USERS_SQL = STAR_CTES + """
SELECT f.user_id, f.level, f.start_time, f.song_id, f.artist_id, f.session_id, f.location,
       f.user_agent, u.first_name, u.last_name, u.gender
FROM facts f JOIN users u ON f.user_id = u.user_id AND f.level = u.level
"""
JOIN_PLAYS_TIME_SQL = STAR_CTES + """
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location,
       f.user_agent, t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM facts f JOIN time t ON f.start_time = t.start_time
"""
DISTINCT_TIMES_SQL = STAR_CTES + "SELECT start_time FROM time"
TABLE_ROW_COUNTS_SQL = STAR_CTES + _STAR_COUNTS
GROUPED_COUNT_SQL = STAR_CTES + """
SELECT level, CAST(hour(start_time) AS INTEGER) AS hour, count(user_id) AS users
FROM facts WHERE user_id IS NOT NULL GROUP BY 1, 2
"""
KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY src_file DESC, src_line DESC) AS rn
  FROM listen_log) WHERE rn = 1
"""
EPOCH_MS_TO_TIMESTAMP_SQL = """
SELECT src_file, src_line, ts, make_timestamp(ts * 1000) AS start_time FROM listen_log
"""
CAST_USER_ID_SQL = """
SELECT src_file, src_line, userId,
       CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS BIGINT) END AS user_id
FROM listen_log
"""
CAST_SESSION_ID_SQL = "SELECT src_file, src_line, CAST(sessionId AS VARCHAR) AS session_id FROM listen_log"
FULL_NAME_SQL = STAR_CTES + "SELECT user_id, first_name || ' ' || last_name AS full_name FROM users"
PLAY_NATURAL_KEY_SQL = """
SELECT src_file, src_line, CAST(sessionId AS VARCHAR) || '-' || CAST(ts AS VARCHAR) AS play_key
FROM listen_log WHERE page = 'NextSong'
"""
PROJECT_PLAYS_SQL = """
SELECT src_file, src_line, make_timestamp(ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS BIGINT) END AS user_id,
       level, song, artist, CAST(sessionId AS VARCHAR) AS session_id, location,
       userAgent AS user_agent, length
FROM listen_log WHERE page = 'NextSong'
"""
BULK_APPEND_SQL = DIM_SONGS_SQL

# Row counts after merging the batch into the stored snapshot; when a merged
# table breaks a key or NOT NULL rule, nothing changes and the stored counts
# are returned.
INCREMENTAL_LOAD_SQL = STAR_CTES + "," + _BATCH_USERS + "," + _NEW_SONGS + "," + _NEW_ARTISTS + """,
new_times AS (SELECT * FROM time WHERE start_time NOT IN (SELECT start_time FROM known_times)),
bad AS (
  SELECT (SELECT count(*) FROM new_songs WHERE title IS NULL OR artist_id IS NULL OR duration IS NULL)
       + (SELECT count(*) FROM new_artists WHERE name IS NULL)
       + (SELECT count(*) FROM merged_users WHERE first_name IS NULL OR last_name IS NULL)
       + (SELECT count(*) FROM facts WHERE start_time IS NULL OR user_id IS NULL) AS n)
SELECT t.table_name, CASE WHEN (SELECT n FROM bad) > 0 THEN t.stored ELSE t.merged END AS row_count
FROM (
  SELECT 'songs' AS table_name, (SELECT count(*) FROM known_songs) AS stored,
         (SELECT count(*) FROM merged_songs) AS merged
  UNION ALL SELECT 'artists', (SELECT count(*) FROM known_artists), (SELECT count(*) FROM merged_artists)
  UNION ALL SELECT 'time', (SELECT count(*) FROM known_times),
                   (SELECT count(*) FROM known_times) + (SELECT count(*) FROM new_times)
  UNION ALL SELECT 'users', (SELECT count(*) FROM known_users), (SELECT count(*) FROM merged_users)
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM known_plays),
                   (SELECT count(*) FROM known_plays) + (SELECT count(*) FROM facts)) t
"""

WEEKLY_RETENTION_SQL = _LISTENING + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t) AS DATE) AS week FROM lp),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, a.week) / 7 AS INTEGER) AS weeks_after,
       count(*) AS users
FROM active a JOIN firsts f USING (user_id) GROUP BY 1, 2
"""

LEVEL_CHANGES_BY_WEEK_SQL = """
WITH ev AS (
  SELECT CAST(userId AS BIGINT) AS user_id, level, ts, src_file, src_line,
         lag(level) OVER (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts, src_file, src_line) AS prev
  FROM listen_log
  WHERE ts IS NOT NULL AND level IS NOT NULL
    AND regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week,
       prev AS from_level, level AS to_level, count(*) AS changes
FROM ev WHERE prev IS NOT NULL AND prev <> level GROUP BY 1, 2, 3
"""

SESSION_GAPS_SQL = """
WITH s AS (""" + SESSION_SUMMARY_SQL + """)
SELECT user_id, session_id, first_ts,
       date_diff('millisecond', lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts, session_id),
                 first_ts) / 1000.0 AS gap_seconds
FROM s
"""

ARTIST_PLAY_SHARE_SQL = STAR_CTES + """
SELECT artist_id, CAST(date_trunc('month', start_time) AS DATE) AS play_month,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM facts WHERE artist_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2
"""

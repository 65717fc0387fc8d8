"""Reference SQL (DuckDB dialect) for every report plain SQL can state.

Each statement reads views named after the tables (checkins, cities, posts,
word_lists, checkin_dump, post_dump). The nearest city is found by brute
force over all cities, independently of the grid pruning of the Spark job,
and paths use ordinary ``lag`` windows; tests compare each report with its
statement here.
"""

from __future__ import annotations


def valid(t: str = "") -> str:
    """SQL predicate: non-null, finite point within range (``t`` is a table prefix)."""
    return (
        f"({t}lat IS NOT NULL AND {t}lon IS NOT NULL AND NOT isnan({t}lat) AND NOT isnan({t}lon)"
        f" AND abs({t}lat) <= 90 AND abs({t}lon) <= 180)"
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL great-circle distance in km, R = 6372.8, with a clamped to [0, 1]."""
    a = (
        f"least(greatest(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2), 0), 1)"
    )
    return f"(2 * 6372.8 * atan2(sqrt({a}), sqrt(1 - {a})))"


# Nearest city per check-in row by brute force; rows sharing seq are copies.
LOCATED_CTE = f"""
best AS (
  SELECT seq, arg_min(struct_pack(city := city, country := country, city_ord := city_ord, km := km),
                      struct_pack(k := km, o := city_ord)) AS b
  FROM (SELECT p.seq, c.city, c.country, c.city_ord, {haversine('p.lat', 'p.lon', 'c.lat', 'c.lon')} AS km
        FROM (SELECT DISTINCT seq, lat, lon FROM checkins WHERE {valid()}) p
        JOIN cities c ON {valid('c.')})
  GROUP BY seq
),
located AS (
  SELECT k.*, CASE WHEN {valid('k.')} THEN struct_extract(b, 'city') END AS city,
         CASE WHEN {valid('k.')} THEN struct_extract(b, 'country') END AS country,
         CASE WHEN {valid('k.')} THEN struct_extract(b, 'city_ord') END AS city_ord,
         CASE WHEN {valid('k.')} THEN struct_extract(b, 'km') END AS distance_km
  FROM checkins k LEFT JOIN best USING (seq)
)"""

PATH_CTE = f"""
path AS (SELECT * FROM checkins WHERE utc_time IS NOT NULL AND {valid()}),
legs AS (
  SELECT *, coalesce({haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')}, 0) AS leg_km
  FROM path WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, seq)
)"""

SESSION_DISTANCES_CTE = f"""{PATH_CTE},
lengths AS (SELECT session_id, sum(leg_km) AS km, count(*) AS n_points FROM legs GROUP BY session_id),
sizes AS (SELECT session_id, count(*) AS n_checkins FROM checkins GROUP BY session_id),
distances AS (
  SELECT s.session_id, s.n_checkins, coalesce(l.km, 0.0) AS distance_km
  FROM sizes s LEFT JOIN lengths l USING (session_id) WHERE s.n_checkins >= 4
)"""

LOCAL_CTE = "local AS (SELECT *, utc_time + to_minutes(tz_offset_min) AS local_time FROM located)"

CHECKIN_LOCAL_TIME_SQL = "SELECT *, utc_time + to_minutes(tz_offset_min) AS local_time FROM checkins"

NEAREST_CITY_SQL = f"WITH {LOCATED_CTE} SELECT * EXCLUDE (city_ord, distance_km) FROM located"

CHECKIN_CITY_DISTANCE_SQL = f"""WITH {LOCATED_CTE}
SELECT checkin_id, seq, city_ord, city, country, distance_km FROM located WHERE {valid()}"""

DISTINCT_COUNTS_SQL = f"""WITH {LOCATED_CTE}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT checkin_id) AS checkins,
       count(DISTINCT session_id) AS sessions, count(DISTINCT country) AS countries,
       count(DISTINCT CASE WHEN city IS NOT NULL AND country IS NOT NULL THEN struct_pack(a := city, b := country) END) AS cities
FROM located"""

COUNT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n FROM checkins"
COUNT_CHECKINS_SQL = "SELECT count(DISTINCT checkin_id) AS n FROM checkins"
COUNT_SESSIONS_SQL = "SELECT count(DISTINCT session_id) AS n FROM checkins"
COUNT_COUNTRIES_SQL = f"WITH {LOCATED_CTE} SELECT count(DISTINCT country) AS n FROM located"
COUNT_CITIES_SQL = f"""WITH {LOCATED_CTE}
SELECT count(DISTINCT CASE WHEN city IS NOT NULL AND country IS NOT NULL THEN struct_pack(a := city, b := country) END) AS n
FROM located"""

CHECKINS_PER_SESSION_SQL = "SELECT session_id, count(*) AS n_checkins FROM checkins GROUP BY session_id"

SESSION_SIZE_HISTOGRAM_SQL = """
SELECT n_checkins, count(*) AS n_sessions
FROM (SELECT session_id, count(*) AS n_checkins FROM checkins GROUP BY session_id) GROUP BY n_checkins"""

SESSION_DISTANCES_SQL = f"WITH {SESSION_DISTANCES_CTE} SELECT * FROM distances"

SESSION_DISTANCES_INPUT_ORDER_SQL = f"""WITH
path AS (SELECT * FROM checkins WHERE {valid()}),
legs AS (
  SELECT *, coalesce({haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')}, 0) AS leg_km
  FROM path WINDOW w AS (PARTITION BY session_id ORDER BY seq)
),
lengths AS (SELECT session_id, sum(leg_km) AS km FROM legs GROUP BY session_id),
sizes AS (SELECT session_id, count(*) AS n_checkins FROM checkins GROUP BY session_id)
SELECT s.session_id, s.n_checkins, coalesce(l.km, 0.0) AS distance_km
FROM sizes s LEFT JOIN lengths l USING (session_id) WHERE s.n_checkins >= 4"""

TOP_SESSIONS_SQL = f"""WITH {SESSION_DISTANCES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_checkins DESC, session_id) AS INTEGER) AS rank, session_id, n_checkins, distance_km
FROM distances WHERE distance_km >= 50 ORDER BY n_checkins DESC, session_id LIMIT 100"""

RANK_SESSIONS_SQL = f"""WITH {SESSION_DISTANCES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_checkins DESC, session_id) AS BIGINT) AS rank, session_id, n_checkins, distance_km
FROM distances WHERE distance_km >= 50"""

TOP_SESSIONS_BY_DISTANCE_SQL = f"""WITH {SESSION_DISTANCES_CTE}
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, session_id) AS INTEGER) AS rank, session_id, n_checkins, distance_km
FROM distances ORDER BY distance_km DESC, session_id LIMIT 100"""

SESSION_LEGS_SQL = f"WITH {PATH_CTE} SELECT session_id, checkin_id, seq, utc_time, lat, lon, leg_km FROM legs"

SESSION_CHECKINS_SQL = """
SELECT session_id, count(*) AS n_checkins,
       list(checkin_id ORDER BY utc_time ASC NULLS LAST, seq) AS checkin_ids,
       list(seq ORDER BY utc_time ASC NULLS LAST, seq) AS seqs
FROM checkins GROUP BY session_id"""

FIRST_ROWS_SQL = "SELECT * FROM checkins ORDER BY seq LIMIT 1000"

SESSION_DURATIONS_SQL = f"""WITH {PATH_CTE},
lengths AS (SELECT session_id, sum(leg_km) AS km, count(*) AS n_points FROM legs GROUP BY session_id),
stats AS (SELECT session_id, min(utc_time) AS first_time, max(utc_time) AS last_time, count(*) AS n_checkins
          FROM checkins GROUP BY session_id)
SELECT s.session_id, s.first_time, s.last_time, CAST(epoch(s.last_time) - epoch(s.first_time) AS BIGINT) AS duration_s,
       s.n_checkins, coalesce(l.n_points, 0) AS n_points, coalesce(l.km, 0.0) AS distance_km
FROM stats s LEFT JOIN lengths l USING (session_id)"""

CHECKINS_PER_CITY_SQL = f"""WITH {LOCATED_CTE}
SELECT city, country, count(*) AS n_rows, count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM located WHERE city IS NOT NULL GROUP BY city, country"""

USER_CITY_COUNTS_SQL = f"""WITH {LOCATED_CTE}
SELECT user_id, count(*) AS n_rows,
       count(DISTINCT CASE WHEN city IS NOT NULL AND country IS NOT NULL THEN struct_pack(a := city, b := country) END) AS n_cities,
       count(DISTINCT country) AS n_countries
FROM located GROUP BY user_id"""

USER_HOME_CITY_SQL = f"""WITH {LOCATED_CTE},
per_city AS (SELECT user_id, city, country, count(*) AS n_rows FROM located WHERE city IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, sum(n_rows) OVER (PARTITION BY user_id) AS n_located,
                  row_number() OVER (PARTITION BY user_id ORDER BY n_rows DESC, city, country) AS r FROM per_city)
SELECT user_id, city AS home_city, country AS home_country, n_rows, CAST(n_located AS BIGINT) AS n_located,
       n_rows / n_located AS share
FROM ranked WHERE r = 1"""

CITY_DAILY_USERS_SQL = f"""WITH {LOCATED_CTE}, {LOCAL_CTE}
SELECT city, country, CAST(local_time AS DATE) AS local_date, count(DISTINCT user_id) AS n_users
FROM local WHERE city IS NOT NULL AND local_time IS NOT NULL GROUP BY ALL"""

CHECKIN_WEEKDAY_HOUR_SQL = """
SELECT dayname(local_time) AS weekday, CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS n_rows
FROM (SELECT utc_time + to_minutes(tz_offset_min) AS local_time FROM checkins) WHERE local_time IS NOT NULL GROUP BY ALL"""

CATEGORY_COUNTS_PER_CITY_SQL = f"""WITH {LOCATED_CTE}
SELECT city, country, category, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM located WHERE city IS NOT NULL GROUP BY city, country, category"""

CHECKINS_PER_COUNTRY_MONTH_SQL = f"""WITH {LOCATED_CTE}, {LOCAL_CTE}
SELECT country, CAST(date_trunc('month', local_time) AS DATE) AS month, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM local WHERE country IS NOT NULL AND local_time IS NOT NULL GROUP BY ALL"""

USER_TRAVEL_TOTALS_SQL = f"""WITH
path AS (SELECT * FROM checkins WHERE utc_time IS NOT NULL AND {valid()}),
legs AS (
  SELECT *, coalesce({haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')}, 0) AS leg_km
  FROM path WINDOW w AS (PARTITION BY user_id, session_id ORDER BY utc_time, seq)
),
lengths AS (SELECT user_id, session_id, sum(leg_km) AS km FROM legs GROUP BY ALL),
groups AS (SELECT DISTINCT user_id, session_id FROM checkins)
SELECT user_id, count(*) AS n_sessions, sum(coalesce(km, 0.0)) AS total_km, max(coalesce(km, 0.0)) AS max_session_km
FROM groups LEFT JOIN lengths USING (user_id, session_id) GROUP BY user_id"""

_LOCATED_PATH = f"""{LOCATED_CTE},
lpath AS (SELECT * FROM located WHERE utc_time IS NOT NULL AND {valid()})"""

MULTI_CITY_SESSIONS_SQL = f"""WITH {_LOCATED_PATH}
SELECT session_id, count(*) AS n_points, count(DISTINCT struct_pack(a := city, b := country)) AS n_cities,
       arg_min(city, struct_pack(t := utc_time, s := seq)) AS first_city,
       arg_max(city, struct_pack(t := utc_time, s := seq)) AS last_city
FROM lpath GROUP BY session_id HAVING count(DISTINCT struct_pack(a := city, b := country)) >= 2"""

CITY_TRANSITIONS_SQL = f"""WITH {_LOCATED_PATH},
moves AS (
  SELECT lag(city) OVER w AS from_city, lag(country) OVER w AS from_country, city AS to_city, country AS to_country,
         row_number() OVER w AS rn
  FROM lpath WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, seq)
)
SELECT from_city, from_country, to_city, to_country, count(*) AS n_moves FROM moves
WHERE rn > 1 AND (from_city IS DISTINCT FROM to_city OR from_country IS DISTINCT FROM to_country)
GROUP BY ALL"""

CITY_DWELL_TIMES_SQL = f"""WITH {_LOCATED_PATH},
steps AS (
  SELECT session_id, city, country, lag(city) OVER w AS pc, lag(country) OVER w AS po,
         epoch(utc_time) - epoch(lag(utc_time) OVER w) AS gap_s, row_number() OVER w AS rn
  FROM lpath WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, seq)
)
SELECT city, country, CAST(sum(gap_s) AS BIGINT) AS dwell_s, count(*) AS n_gaps, count(DISTINCT session_id) AS n_sessions
FROM steps WHERE rn > 1 AND pc IS NOT DISTINCT FROM city AND po IS NOT DISTINCT FROM country GROUP BY city, country"""

DEDUPE_CHECKINS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY checkin_id ORDER BY received_at DESC, seq DESC) AS rn FROM checkins
) WHERE rn = 1"""

# Raw export lines: one trailing CR dropped, data lines start with an ASCII digit.
_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _int_ok(f: str) -> str:
    return f"(coalesce({f}, '') = '' OR (regexp_full_match({f}, {_INT}) AND TRY_CAST({f} AS INTEGER) IS NOT NULL))"


def _coord_ok(f: str, limit: int) -> str:
    return (
        f"(coalesce({f}, '') = '' OR (regexp_full_match({f}, {_DEC}) AND TRY_CAST({f} AS DOUBLE) IS NOT NULL"
        f" AND isfinite(TRY_CAST({f} AS DOUBLE)) AND abs(TRY_CAST({f} AS DOUBLE)) <= {limit}))"
    )


def _num(f: str, t: str) -> str:
    return f"CASE WHEN coalesce({f}, '') = '' THEN NULL ELSE TRY_CAST({f} AS {t}) END"


_CHECKIN_LINES = f"""
lines AS (
  SELECT line_no, file, line, string_split(s, chr(9)) AS f
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS s FROM checkin_dump)
  WHERE regexp_matches(s, '^[0-9]')
),
checked AS (
  SELECT *,
    len(f) >= 7 AS n_ok,
    (f[4] = '' OR (regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND TRY_CAST(f[4] AS TIMESTAMP) IS NOT NULL)) AS t_ok,
    {_int_ok('f[5]')} AS tz_ok, {_coord_ok('f[6]', 90)} AS lat_ok, {_coord_ok('f[7]', 180)} AS lon_ok
  FROM lines
)"""

LOAD_CHECKINS_SQL = f"""WITH {_CHECKIN_LINES}
SELECT line_no, f[1] AS checkin_id, f[2] AS user_id, f[3] AS session_id,
       CASE WHEN f[4] = '' THEN NULL ELSE CAST(f[4] AS TIMESTAMP) END AS utc_time,
       {_num('f[5]', 'INTEGER')} AS tz_offset_min, {_num('f[6]', 'DOUBLE')} AS lat, {_num('f[7]', 'DOUBLE')} AS lon,
       coalesce(f[8], '') AS category, coalesce(f[9], '') AS subcategory
FROM checked WHERE n_ok AND t_ok AND tz_ok AND lat_ok AND lon_ok"""

CHECKIN_REJECTS_SQL = f"""WITH {_CHECKIN_LINES}
SELECT line_no, file, line,
       CASE WHEN NOT n_ok THEN 'too_few_fields' WHEN NOT t_ok THEN 'bad_time' WHEN NOT tz_ok THEN 'bad_offset'
            WHEN NOT lat_ok THEN 'bad_lat' ELSE 'bad_lon' END AS reason
FROM checked WHERE NOT (n_ok AND t_ok AND tz_ok AND lat_ok AND lon_ok)"""

_POST_LINES = f"""
lines AS (
  SELECT line_no, file, line, string_split(s, chr(9)) AS f
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS s FROM post_dump)
  WHERE regexp_matches(s, '^[0-9]')
),
checked AS (
  SELECT *, len(f) >= 13 AS n_ok,
    (regexp_full_match(f[1], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AS e_ok,
    {_int_ok('f[9]')} AS tz_ok, {_int_ok('f[10]')} AS nf_ok, {_coord_ok('f[12]', 90)} AS lat_ok, {_coord_ok('f[13]', 180)} AS lon_ok
  FROM lines
)"""

LOAD_POSTS_SQL = f"""WITH {_POST_LINES}
SELECT line_no, CAST(f[1] AS BIGINT) AS utc_epoch_s, f[2] AS country_name, f[3] AS country_code, f[4] AS place_type,
       f[5] AS city, f[6] AS lang, f[7] AS username, f[8] AS screen_name,
       {_num('f[9]', 'INTEGER')} AS tz_offset_min, {_num('f[10]', 'INTEGER')} AS n_friends, f[11] AS text,
       {_num('f[12]', 'DOUBLE')} AS lat, {_num('f[13]', 'DOUBLE')} AS lon
FROM checked WHERE n_ok AND e_ok AND tz_ok AND nf_ok AND lat_ok AND lon_ok"""

POST_REJECTS_SQL = f"""WITH {_POST_LINES}
SELECT line_no, file, line,
       CASE WHEN NOT n_ok THEN 'too_few_fields' WHEN NOT e_ok THEN 'bad_epoch' WHEN NOT tz_ok THEN 'bad_offset'
            WHEN NOT nf_ok THEN 'bad_friends' WHEN NOT lat_ok THEN 'bad_lat' ELSE 'bad_lon' END AS reason
FROM checked WHERE NOT (n_ok AND e_ok AND tz_ok AND nf_ok AND lat_ok AND lon_ok)"""

LOAD_CITIES_SQL = f"SELECT city_ord, city, lat, lon, country_code, country FROM cities WHERE {valid()}"

# Sentiment.
LEXICON_CTE = """
lexicon AS (
  SELECT word, CAST(min(CASE WHEN list = 'negative' THEN -1 ELSE 1 END) AS INTEGER) AS polarity
  FROM word_lists WHERE list IN ('positive', 'negative') AND NOT regexp_full_match(word, '\\s*') GROUP BY word
)"""

_TOKENS = "list_filter(string_split(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z ]', '', 'g')), ' '), lambda x: x <> '')"

_KEPT = "country_code = 'US' AND place_type = 'city' AND lang = 'en'"

# One row per post_id with its score; rows sharing a post_id are copies.
SCORES_CTE = f"""{LEXICON_CTE},
uposts AS (SELECT DISTINCT ON (post_id) * FROM posts),
toks AS (SELECT post_id, unnest({_TOKENS}) AS token FROM uposts),
scores AS (
  SELECT u.post_id, CAST(coalesce(s.score, 0) AS INTEGER) AS score, CAST(sign(coalesce(s.score, 0)) AS INTEGER) AS polarity
  FROM uposts u LEFT JOIN (SELECT post_id, sum(polarity) AS score FROM toks JOIN lexicon ON token = word GROUP BY post_id) s
  USING (post_id)
)"""

_WEEKDAY = "dayname(make_date(1970, 1, 1) + CAST(floor((utc_epoch_s + 60 * tz_offset_min) / 86400) AS INTEGER))"
_LOCAL_DATE = "(DATE '1970-01-01' + CAST(floor((utc_epoch_s + 60 * tz_offset_min) / 86400) AS INTEGER))"

BUILD_LEXICON_SQL = f"WITH {LEXICON_CTE} SELECT * FROM lexicon"

LEXICON_CONFLICTS_SQL = """
SELECT word, count(*) FILTER (WHERE list = 'positive') AS n_positive, count(*) FILTER (WHERE list = 'negative') AS n_negative,
       CAST(CASE WHEN count(*) FILTER (WHERE list = 'negative') > 0 THEN -1 ELSE 1 END AS INTEGER) AS polarity
FROM word_lists WHERE list IN ('positive', 'negative') AND NOT regexp_full_match(word, '\\s*')
GROUP BY word HAVING count(*) >= 2"""

US_CITY_ENGLISH_POSTS_SQL = f"SELECT * FROM posts WHERE {_KEPT}"

DEDUPE_POSTS_SQL = "SELECT DISTINCT ON (post_id) * FROM posts"

POST_TOKENS_SQL = f"""
SELECT post_id, {_TOKENS} AS tokens, CAST(len({_TOKENS}) AS INTEGER) AS n_tokens FROM (SELECT DISTINCT ON (post_id) * FROM posts)"""

POST_SCORE_SQL = f"WITH {SCORES_CTE} SELECT post_id, score, polarity FROM scores"

POST_LEXICON_MATCHES_SQL = f"""WITH {LEXICON_CTE},
uposts AS (SELECT DISTINCT ON (post_id) * FROM posts),
toks AS (SELECT post_id, unnest({_TOKENS}) AS token, generate_subscripts({_TOKENS}, 1) AS pos FROM uposts),
m AS (SELECT post_id, list(token ORDER BY pos) FILTER (WHERE polarity = 1) AS p, list(token ORDER BY pos) FILTER (WHERE polarity = -1) AS n
      FROM toks JOIN lexicon ON token = word GROUP BY post_id)
SELECT post_id, coalesce(p, []) AS positive_words, coalesce(n, []) AS negative_words FROM uposts LEFT JOIN m USING (post_id)"""

POST_LOCAL_DATES_SQL = f"""
SELECT post_id, {_LOCAL_DATE} AS local_date, {_WEEKDAY} AS weekday FROM (SELECT DISTINCT ON (post_id) * FROM posts)"""

USER_WEEKDAYS_SQL = f"SELECT post_id, screen_name, {_WEEKDAY} AS weekday FROM posts"

POST_POLARITY_SQL = f"""WITH {SCORES_CTE}
SELECT p.post_id, p.city, {_WEEKDAY} AS weekday, s.polarity FROM posts p JOIN scores s USING (post_id) WHERE {_KEPT}"""

CITY_WEEKDAY_SENTIMENT_SQL = f"""WITH {SCORES_CTE}
SELECT p.city, {_WEEKDAY} AS weekday, CAST(sum(s.polarity) AS BIGINT) AS polarity_sum
FROM posts p JOIN scores s USING (post_id) WHERE {_KEPT} AND tz_offset_min IS NOT NULL GROUP BY ALL"""

CITY_WEEKDAY_SENTIMENT_LEGACY_SQL = f"""WITH {SCORES_CTE}
SELECT p.city, dayname({_LOCAL_DATE} + 1) AS weekday, CAST(sum(s.polarity) AS BIGINT) AS polarity_sum
FROM posts p JOIN scores s USING (post_id) WHERE {_KEPT} AND tz_offset_min IS NOT NULL GROUP BY ALL"""

CITY_SENTIMENT_TOTALS_SQL = f"""WITH {SCORES_CTE}
SELECT city, count(*) AS n_posts, count(*) FILTER (WHERE polarity = 1) AS n_positive,
       count(*) FILTER (WHERE polarity = 0) AS n_neutral, count(*) FILTER (WHERE polarity = -1) AS n_negative,
       CAST(sum(polarity) AS BIGINT) AS polarity_sum
FROM uposts JOIN scores USING (post_id) WHERE {_KEPT} GROUP BY city"""

USER_SENTIMENT_SQL = f"""WITH {SCORES_CTE}
SELECT screen_name, count(*) AS n_posts, count(*) FILTER (WHERE polarity = 1) AS n_positive,
       count(*) FILTER (WHERE polarity = -1) AS n_negative, CAST(sum(polarity) AS BIGINT) AS polarity_sum
FROM uposts JOIN scores USING (post_id) GROUP BY screen_name"""

HOURLY_SENTIMENT_SQL = f"""WITH {SCORES_CTE}
SELECT CAST(floor(((utc_epoch_s + 60 * tz_offset_min) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS polarity_sum, sum(polarity) / count(*) AS mean_polarity
FROM uposts JOIN scores USING (post_id) WHERE {_KEPT} AND tz_offset_min IS NOT NULL GROUP BY 1"""

CITY_DAILY_SENTIMENT_SQL = f"""WITH {SCORES_CTE}
SELECT city, {_LOCAL_DATE} AS local_date, count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS polarity_sum
FROM uposts JOIN scores USING (post_id) WHERE {_KEPT} AND tz_offset_min IS NOT NULL GROUP BY ALL"""

LEXICON_WORD_COUNTS_SQL = f"""WITH {LEXICON_CTE},
toks AS (SELECT post_id, unnest({_TOKENS}) AS token FROM (SELECT DISTINCT ON (post_id) * FROM posts WHERE {_KEPT}))
SELECT word, any_value(polarity) AS polarity, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts
FROM toks JOIN lexicon ON token = word GROUP BY word"""

TOP_UNMATCHED_TOKENS_SQL = f"""WITH {LEXICON_CTE},
toks AS (SELECT post_id, unnest({_TOKENS}) AS token FROM (SELECT DISTINCT ON (post_id) * FROM posts WHERE {_KEPT})),
c AS (SELECT token, count(*) AS n_occurrences FROM toks WHERE token NOT IN (SELECT word FROM lexicon) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank, token, n_occurrences
FROM c ORDER BY n_occurrences DESC, token LIMIT 100"""


USER_ENCOUNTERS_SQL = f"""WITH
p AS (SELECT DISTINCT user_id, checkin_id, utc_time, lat, lon FROM checkins WHERE utc_time IS NOT NULL AND {valid()}),
met AS (SELECT a.user_id AS user_a, b.user_id AS user_b, a.checkin_id AS id_a, b.checkin_id AS id_b, a.utc_time AS ta, b.utc_time AS tb
        FROM p a JOIN p b ON b.utc_time BETWEEN a.utc_time - INTERVAL 60 MINUTE AND a.utc_time + INTERVAL 60 MINUTE
        WHERE a.user_id < b.user_id AND {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1)
SELECT user_a, user_b, count(DISTINCT struct_pack(a := id_a, b := id_b)) AS n_encounters,
       min(least(ta, tb)) AS first_time, max(greatest(ta, tb)) AS last_time
FROM met GROUP BY user_a, user_b"""


SIMILAR_CITIES_SQL = f"""WITH {LOCATED_CTE},
v AS (SELECT DISTINCT city, country, user_id FROM located WHERE city IS NOT NULL),
n AS (SELECT city, country, count(*) AS n FROM v GROUP BY ALL),
p AS (SELECT a.city, a.country, b.city AS other_city, b.country AS other_country, count(*) AS n_common
      FROM v a JOIN v b USING (user_id) WHERE (a.city, a.country) <> (b.city, b.country) GROUP BY ALL),
s AS (SELECT p.*, n_common / (n.n + m.n - n_common) AS similarity
      FROM p JOIN n USING (city, country) JOIN n m ON m.city = other_city AND m.country = other_country)
SELECT city, country, CAST(row_number() OVER (PARTITION BY city, country ORDER BY similarity DESC, other_city, other_country) AS INTEGER) AS rank,
       other_city, other_country, n_common, similarity
FROM s QUALIFY rank <= 10"""

IMPLAUSIBLE_MOVES_SQL = f"""WITH
p AS (SELECT * FROM checkins WHERE utc_time IS NOT NULL AND {valid()}),
l AS (SELECT user_id, lag(checkin_id) OVER w AS from_checkin_id, lag(seq) OVER w AS from_seq, checkin_id AS to_checkin_id, seq AS to_seq,
             CAST(epoch(utc_time) - epoch(lag(utc_time) OVER w) AS BIGINT) AS elapsed_s,
             {haversine('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} AS distance_km
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY utc_time, seq))
SELECT * FROM l WHERE distance_km >= 50 AND distance_km > 1000 * elapsed_s / 3600"""

CITY_DISTINCTIVE_WORDS_SQL = f"""WITH
k AS (SELECT DISTINCT ON (post_id) * FROM posts WHERE {_KEPT}),
t AS (SELECT DISTINCT post_id, city, unnest({_TOKENS}) AS token FROM k),
c AS (SELECT city, token, count(*) AS o11, sum(count(*)) OVER (PARTITION BY token) AS n_token FROM t GROUP BY city, token),
g AS (SELECT city, count(*) AS n_city, sum(count(*)) OVER () AS n_all FROM k GROUP BY city),
o AS (SELECT city, token, o11, n_token - o11 AS o12, n_city - o11 AS o21, n_all - n_token - n_city + o11 AS o22, n_token, n_city, n_all
      FROM c JOIN g USING (city) WHERE o11 * n_all > n_token * n_city),
s AS (SELECT city, token, o11 AS n_posts, 2 * (
        o11 * ln(o11 * n_all / (n_token * n_city))
        + CASE WHEN o12 = 0 THEN 0 ELSE o12 * ln(o12 * n_all / (n_token * (n_all - n_city))) END
        + CASE WHEN o21 = 0 THEN 0 ELSE o21 * ln(o21 * n_all / ((n_all - n_token) * n_city)) END
        + CASE WHEN o22 = 0 THEN 0 ELSE o22 * ln(o22 * n_all / ((n_all - n_token) * (n_all - n_city))) END) AS score FROM o)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY round(score, 9) DESC, token) AS INTEGER) AS rank, token, n_posts, score
FROM s QUALIFY rank <= 10"""

DERIVE_SESSIONS_SQL = """WITH
r AS (SELECT row_number() OVER () AS row, * FROM checkins),
p AS (SELECT row, user_id, utc_time, seq, utc_time > lag(utc_time) OVER (PARTITION BY user_id ORDER BY utc_time, seq, row) + INTERVAL 6 HOUR AS pause
      FROM r WHERE utc_time IS NOT NULL),
s AS (SELECT row, user_id || '_' || CAST(count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY utc_time, seq) AS BIGINT) AS id FROM p)
SELECT r.* EXCLUDE (row) REPLACE (s.id AS session_id) FROM r LEFT JOIN s USING (row)"""

USER_TRIPS_SQL = f"""WITH {LOCATED_CTE},
v AS (SELECT user_id, city, country, count(DISTINCT checkin_id) AS n FROM located WHERE city IS NOT NULL GROUP BY ALL),
h AS (SELECT user_id, city AS home_city, country AS home_country FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city, country) = 1),
p AS (SELECT DISTINCT user_id, checkin_id, seq, utc_time, city, country, home_city, home_country, (city, country) <> (home_city, home_country) AS away
      FROM located JOIN h USING (user_id) WHERE city IS NOT NULL AND utc_time IS NOT NULL),
t AS (SELECT *, count(*) FILTER (NOT away) OVER (PARTITION BY user_id ORDER BY utc_time, seq) AS trip FROM p)
SELECT user_id, arg_min(seq, (utc_time, seq)) AS first_seq, home_city, home_country, min(utc_time) AS start_time, max(utc_time) AS end_time,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT (city, country)) AS n_cities, count(DISTINCT country) AS n_countries
FROM t WHERE away GROUP BY user_id, home_city, home_country, trip"""

CHECKIN_MAP_TILES_SQL = """WITH
p AS (SELECT checkin_id, user_id, CASE WHEN lon = 180 THEN -180 ELSE lon END AS lon, radians(lat) AS phi
      FROM checkins WHERE NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 85.05 AND abs(lon) <= 180)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(2 ** z * (lon + 180) / 360) AS INTEGER) AS x,
       CAST(floor(2 ** z * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS INTEGER) AS y,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM p, range(15) AS zooms(z) GROUP BY ALL"""

CHECKIN_HISTORY_SQL = """WITH
s AS (SELECT * FROM checkins QUALIFY row_number() OVER (PARTITION BY checkin_id, received_at ORDER BY seq DESC) = 1),
c AS (SELECT *, struct_pack(user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory) AS content FROM s),
v AS (SELECT * FROM c WINDOW w AS (PARTITION BY checkin_id ORDER BY received_at)
      QUALIFY lag(seq) OVER w IS NULL OR content IS DISTINCT FROM lag(content) OVER w)
SELECT * EXCLUDE (content, received_at), received_at AS valid_from, lead(received_at) OVER (PARTITION BY checkin_id ORDER BY received_at) AS valid_to FROM v"""

PUBLISHABLE_CHECKIN_COUNTS_SQL = f"""WITH {LOCATED_CTE},
d AS (SELECT *, CAST(date_trunc('month', utc_time + to_minutes(tz_offset_min)) AS DATE) AS month FROM located
      QUALIFY row_number() OVER (PARTITION BY checkin_id ORDER BY received_at DESC, seq DESC) = 1),
one AS (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY country, city, category, month) AS n FROM d WHERE city IS NOT NULL AND month IS NOT NULL),
two AS (SELECT * EXCLUDE (n), count(DISTINCT user_id) OVER (PARTITION BY country, city, month) AS n FROM one WHERE n < 10),
three AS (SELECT * EXCLUDE (n), count(DISTINCT user_id) OVER (PARTITION BY country, month) AS n FROM two WHERE n < 10),
a AS (SELECT 1 AS level, country, city, category, month, user_id FROM one WHERE n >= 10
      UNION ALL SELECT 2, country, city, NULL, month, user_id FROM two WHERE n >= 10
      UNION ALL SELECT 3, country, NULL, NULL, month, user_id FROM three WHERE n >= 10)
SELECT level, country, city, category, month, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users FROM a GROUP BY ALL"""

TRENDING_HASHTAGS_SQL = f"""WITH
t AS (SELECT {_LOCAL_DATE} AS local_date, screen_name,
             unnest(regexp_extract_all(text, '(^|[^\\p{{L}}\\p{{Nd}}_])#([\\p{{L}}\\p{{M}}\\p{{Nd}}_]+)', 2)) AS tag FROM posts),
d AS (SELECT local_date, lower(tag) AS hashtag, count(DISTINCT screen_name) AS n_authors
      FROM t WHERE regexp_matches(tag, '\\p{{L}}') AND local_date IS NOT NULL GROUP BY ALL),
g AS (SELECT d.*, coalesce((SELECT CAST(sum(e.n_authors) AS BIGINT) FROM d e
                            WHERE e.hashtag = d.hashtag AND e.local_date BETWEEN d.local_date - 7 AND d.local_date - 1), 0) AS n_before FROM d)
SELECT local_date, CAST(row_number() OVER (PARTITION BY local_date ORDER BY 7 * n_authors - n_before DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n_authors, n_before, 7 * n_authors - n_before AS growth
FROM g WHERE 7 * n_authors > n_before QUALIFY rank <= 10"""


CHECKIN_EXPORT_REPORT_SQL = f"""WITH checkins AS (SELECT *, line_no AS seq FROM ({LOAD_CHECKINS_SQL})), {LOCATED_CTE}
SELECT * EXCLUDE (seq, city, country, city_ord, distance_km), utc_time + to_minutes(tz_offset_min) AS local_time, city, country FROM located"""

POST_EXPORT_REPORT_SQL = f"WITH posts AS (SELECT *, line_no AS post_id FROM ({LOAD_POSTS_SQL})), {CITY_WEEKDAY_SENTIMENT_SQL.removeprefix('WITH ')}"


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB statement."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }

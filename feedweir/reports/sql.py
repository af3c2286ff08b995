"""What each report returns, as plain DuckDB SQL. The tests compare the two."""

from feedweir.operators.sql import USER_POSTS_CTE

USER_POSTS_SQL = f"WITH {USER_POSTS_CTE} SELECT * FROM user_posts"

HEADLINE_KPIS_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT count(DISTINCT user_id) AS total_users, count(post_id) AS total_posts,
       count(DISTINCT user_city) AS active_cities
FROM user_posts
"""

USERS_BY_CITY_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT user_city, count(DISTINCT user_id) AS users
FROM user_posts WHERE user_city IS NOT NULL GROUP BY user_city ORDER BY user_city
"""

USER_OPTIONS_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT user_name, row_number() OVER (ORDER BY user_name) AS list_position
FROM user_posts WHERE user_name IS NOT NULL GROUP BY user_name ORDER BY user_name
"""


def binned_sql(rows: str, window: str = "") -> str:
    """`rows` with the `bin` and `bin_start` of each, within the time span of its `window`."""
    return f"""(
        SELECT *, least(9, 10 * (micros - lo) // greatest(hi - lo, 1))::INT AS bin,
               make_timestamp(lo + bin * (hi - lo) // 10) AS bin_start
        FROM (SELECT *, epoch_us(process_ts) AS micros, min(micros) OVER ({window}) AS lo,
                     max(micros) OVER ({window}) AS hi
              FROM {rows}))"""


POSTS_OVER_TIME_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT bin, bin_start, user_name, count(*) AS posts FROM {binned_sql("user_posts")} GROUP BY ALL
"""

USER_HISTOGRAMS_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT user_name, bin, bin_start, count(*) AS posts
FROM {binned_sql("user_posts", "PARTITION BY user_name")} WHERE user_name IS NOT NULL GROUP BY ALL
"""

RECENT_POSTS_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT rank() OVER (ORDER BY process_ts DESC) AS recency_rank,
       post_id, post_title, user_name, user_city, process_ts
FROM user_posts ORDER BY recency_rank
"""

FIRST_PAGE_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT row_number() OVER (ORDER BY process_ts DESC, post_id NULLS LAST, post_title NULLS LAST,
                          user_name NULLS LAST, user_city NULLS LAST) AS list_position,
       post_id, post_title, user_name, user_city, process_ts
FROM user_posts ORDER BY list_position LIMIT 100
"""

USER_ACTIVITY_SQL = """
WITH dated AS (SELECT *, process_ts::DATE AS day FROM feed_posts WHERE process_ts IS NOT NULL),
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
          FROM dated GROUP BY user_id, day)
    GROUP BY user_id, streak)
SELECT u.user_id, count(day) AS post_rows, count(DISTINCT post_id) AS distinct_posts,
       count(DISTINCT day) AS active_days,
       (SELECT coalesce(max(days), 0) FROM streaks s WHERE s.user_id = u.user_id)
           AS longest_streak_days,
       min(process_ts) AS first_ts, max(process_ts) AS last_ts
FROM (SELECT DISTINCT user_id FROM feed_users WHERE user_id IS NOT NULL) u
LEFT JOIN dated USING (user_id) GROUP BY u.user_id
"""

CITY_DAILY_TREND_SQL = f"""
WITH {USER_POSTS_CTE},
dated AS (SELECT *, process_ts::DATE AS day FROM user_posts),
days AS (SELECT DISTINCT user_city, day AS process_day FROM dated)
SELECT user_city, process_day, count(post_id) FILTER (day = process_day) AS posts,
       count(DISTINCT user_id) FILTER (day = process_day) AS users,
       count(post_id) AS posts_7d, count(DISTINCT user_id) AS users_7d
FROM days JOIN dated USING (user_city) WHERE day BETWEEN process_day - 6 AND process_day
GROUP BY ALL
"""

TOP_POSTERS_SQL = f"""
WITH {USER_POSTS_CTE}
SELECT user_city,
       row_number() OVER (PARTITION BY user_city ORDER BY posts DESC, user_id)::INT AS city_rank,
       user_id, posts, posts / sum(posts) OVER (PARTITION BY user_city) AS post_share
FROM (SELECT user_city, user_id, count(*) AS posts FROM user_posts
      WHERE user_city IS NOT NULL AND post_id IS NOT NULL GROUP BY ALL)
QUALIFY city_rank <= 3
"""

COHORT_RETENTION_SQL = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', process_ts)::DATE AS week
    FROM feed_posts WHERE user_id IS NOT NULL AND process_ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM feed_posts a JOIN feed_posts b USING (post_id) WHERE a.user_id <> b.user_id),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM feed_posts WHERE user_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = user_id WHERE origin < other)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
"""

TRENDING_WORDS_SQL = r"""
WITH weekly AS (
    SELECT week_start, word, count(DISTINCT sl_no) AS posts
    FROM (SELECT sl_no, date_trunc('week', process_ts)::DATE AS week_start,
                 unnest(regexp_extract_all(lower(post_title), '\p{L}+')) AS word
          FROM feed_posts WHERE process_ts IS NOT NULL)
    GROUP BY ALL),
gains AS (
    SELECT w.*, w.posts - coalesce(b.posts, 0) AS gain
    FROM weekly w LEFT JOIN weekly b ON b.word = w.word AND b.week_start = w.week_start - 7)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, word)::INT AS trend_rank,
       word, posts, gain
FROM gains WHERE gain > 0 QUALIFY trend_rank <= 10
"""

POST_HISTORY_CTE = """states AS (
    SELECT * FROM feed_posts WHERE process_ts IS NOT NULL
    UNION ALL
    SELECT * FROM post_versions ANTI JOIN feed_posts USING (sl_no, process_ts))"""

TITLE_EDITS_SQL = f"""
WITH {POST_HISTORY_CTE}
SELECT sl_no, row_number() OVER (PARTITION BY sl_no ORDER BY process_ts) AS edit_no, post_id,
       user_id, process_ts AS edited_ts, old_title, post_title AS new_title
FROM (SELECT *, lag(post_title) OVER history AS old_title, row_number() OVER history AS nth
      FROM states WINDOW history AS (PARTITION BY sl_no ORDER BY process_ts))
WHERE nth > 1 AND old_title IS DISTINCT FROM post_title
"""

POSTS_AS_OF_SQL = f"""
WITH {POST_HISTORY_CTE}
SELECT * FROM states WHERE process_ts <= TIMESTAMP '2026-03-15'
QUALIFY row_number() OVER (PARTITION BY sl_no ORDER BY process_ts DESC) = 1
"""

USERS_AS_OF_SQL = """
SELECT * FROM user_snapshots
WHERE snapshot_ts = (
    SELECT max(snapshot_ts) FROM user_snapshots WHERE snapshot_ts <= TIMESTAMP '2026-03-15')
"""

REDELIVERY_SQL = """
WITH kinds AS (
    SELECT delivered_ts::DATE AS delivered_day,
           CASE WHEN post_id IS NULL OR user_id IS NULL THEN 'unkeyed'
                WHEN row_number() OVER sent = 1 THEN 'first'
                WHEN lag(post_title) OVER sent IS DISTINCT FROM post_title THEN 'edited'
                ELSE 'unchanged' END AS kind
    FROM (SELECT DISTINCT * FROM staged_posts)
    WINDOW sent AS (PARTITION BY post_id, user_id ORDER BY delivered_ts, delivery_id, pos))
SELECT delivered_day, count(*) AS deliveries, count(*) FILTER (kind = 'first') AS first_deliveries,
       count(*) FILTER (kind = 'unchanged') AS unchanged,
       count(*) FILTER (kind = 'edited') AS edited, count(*) FILTER (kind = 'unkeyed') AS unkeyed
FROM kinds GROUP BY delivered_day
"""

LATE_DELIVERIES_SQL = """
SELECT sent_ts::DATE AS delivered_day, count(*) AS deliveries,
       count(*) FILTER (sent_ts < newest_ts) AS late_deliveries,
       count(*) FILTER (behind > 300) AS very_late_deliveries,
       coalesce(sum(n) FILTER (sent_ts < newest_ts), 0)::BIGINT AS late_rows,
       max(behind) AS max_seconds_behind
FROM (SELECT *, max(sent_ts) OVER (ORDER BY delivery_id) AS newest_ts,
             date_diff('second', sent_ts, newest_ts) AS behind
      FROM (SELECT delivery_id, max(delivered_ts) AS sent_ts, count(*) AS n
            FROM staged_posts GROUP BY delivery_id))
GROUP BY delivered_day
"""

PROFILE_DRIFT_SQL = """
WITH latest AS (
    SELECT user_id, user_name AS latest_name, user_city AS latest_city, delivered_ts AS latest_ts
    FROM staged_posts SEMI JOIN feed_users USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY delivered_ts DESC, delivery_id DESC, pos DESC) = 1)
SELECT *,
       NOT EXISTS (FROM feed_users u WHERE u.user_id = l.user_id
                   AND user_name IS NOT DISTINCT FROM latest_name) AS name_is_new,
       NOT EXISTS (FROM feed_users u WHERE u.user_id = l.user_id
                   AND user_city IS NOT DISTINCT FROM latest_city) AS city_is_new
FROM latest l
WHERE NOT EXISTS (FROM feed_users u WHERE u.user_id = l.user_id
                  AND user_name IS NOT DISTINCT FROM latest_name
                  AND user_city IS NOT DISTINCT FROM latest_city)
"""

PROFILE_HISTORY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY delivered_ts, delivery_id, pos) AS n
    FROM (SELECT DISTINCT * FROM staged_posts WHERE user_id IS NOT NULL)),
stretches AS (
    SELECT user_id, user_name, user_city, min(n) AS start, min(delivered_ts) AS valid_from,
           count(*) AS deliveries
    FROM (SELECT *, n - row_number() OVER (PARTITION BY user_id, user_name, user_city ORDER BY n)
                    AS stretch FROM numbered)
    GROUP BY user_id, user_name, user_city, stretch)
SELECT user_id, row_number() OVER history AS version_no, user_name, user_city, valid_from,
       lead(valid_from) OVER history AS valid_to, deliveries
FROM stretches WINDOW history AS (PARTITION BY user_id ORDER BY start)
"""

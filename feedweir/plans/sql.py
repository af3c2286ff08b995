"""Reference DuckDB queries for the batch jobs. Tests compare each job's output against these."""

from feedweir.operators.sql import (
    ALL_ELEMENTS_CTE,
    IS_HTTP_OK,
    ELEMENT_COLUMNS_SQL,
    NOW_SQL,
    PENDING_ELEMENTS_CTE,
    USER_POSTS_CTE,
    array_length_sql,
    elements_cte_sql,
    next_run_sql,
)
from feedweir.reports.sql import binned_sql

MAX_SERIAL_SQL = "(SELECT coalesce(max(sl_no), 0) FROM feed_posts)"

END_TO_END_USER_POSTS_SQL = f"""
WITH raw_documents AS (
    SELECT poll_id AS id, url AS filename, polled_ts AS insert_ts, body AS json_file
    FROM api_responses WHERE {IS_HTTP_OK}),
{ALL_ELEMENTS_CTE},
posts AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM elements WHERE reason IS NULL),
users AS (SELECT DISTINCT user_id, user_name, user_city FROM posts)
SELECT users.*, post_id, post_title, {NOW_SQL} AS process_ts FROM users JOIN posts USING (user_id)
"""

EXTRACTED_POSTS_SQL = f"""
WITH {PENDING_ELEMENTS_CTE} SELECT raw_id, pos, {ELEMENT_COLUMNS_SQL} FROM elements WHERE NOT has_bad_id
"""

DOCUMENT_STATES_SQL = """
SELECT id, filename, sync_ind AS state_before,
       if(sync_ind = 'N' AND insert_ts <= TIMESTAMP '2026-04-28', 'P', sync_ind) AS state_claimed,
       if(state_claimed = 'P', 'Y', state_claimed) AS state_completed
FROM raw_documents
"""

USERS_AFTER_INSERT_SQL = """
SELECT *, false AS inserted FROM feed_users
UNION ALL
SELECT DISTINCT user_id, user_name, user_city, true FROM staged_posts
WHERE user_id NOT IN (SELECT user_id FROM feed_users)
"""

# Selects the posts table after merging in `batch`, which has the staging table's schema.
MERGE_BODY_SQL = f"""
latest AS (
    SELECT post_id, user_id, last(post_title ORDER BY delivery_id, pos) AS title, true AS matched
    FROM batch GROUP BY ALL),
new AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM batch ANTI JOIN feed_posts USING (post_id, user_id))
SELECT sl_no, post_id, if(matched, title, post_title) AS post_title, user_id,
       if(matched, {NOW_SQL}, process_ts) AS process_ts
FROM feed_posts LEFT JOIN latest USING (post_id, user_id)
UNION ALL
SELECT {MAX_SERIAL_SQL} + row_number() OVER (
           ORDER BY post_id NULLS FIRST, user_id NULLS FIRST, post_title NULLS FIRST),
       post_id, post_title, user_id, {NOW_SQL}
FROM new
"""

MERGED_POSTS_SQL = f"WITH batch AS (FROM staged_posts), {MERGE_BODY_SQL}"

SYNCED_POSTS_SQL = f"""
WITH {PENDING_ELEMENTS_CTE},
batch AS (SELECT *, raw_id AS delivery_id FROM elements WHERE NOT has_bad_id), {MERGE_BODY_SQL}
"""

RESYNCED_POSTS_SQL = f"""
WITH requests AS (
    SELECT raw_id AS id, true AS requested,
           arg_max(repaired_json, request_id)
               FILTER ({array_length_sql("repaired_json")} IS NOT NULL) AS repair
    FROM requeue_requests GROUP BY raw_id),
requeued AS (
    SELECT id, filename, insert_ts, coalesce(repair, json_file) AS json_file, sync_ind, requested
    FROM raw_documents LEFT JOIN requests USING (id)),
{elements_cte_sql("requested OR sync_ind IN ('N', 'P')", "requeued")},
batch AS (SELECT *, raw_id AS delivery_id FROM elements WHERE NOT has_bad_id), {MERGE_BODY_SQL}
"""

STEP_COUNTS_SQL = f"""
WITH {PENDING_ELEMENTS_CTE},
batch AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM elements WHERE NOT has_bad_id)
SELECT 'staging_cleared' AS step, count(*) AS affected_rows FROM staged_posts
UNION ALL SELECT 'claimed', count(*) FROM raw_documents WHERE sync_ind = 'N'
UNION ALL SELECT 'staged', count(*) FROM elements WHERE NOT has_bad_id
UNION ALL SELECT 'quarantined', count(*) FROM elements WHERE has_bad_id
UNION ALL SELECT 'users_inserted', count(DISTINCT (user_id, user_name, user_city)) FROM batch
          WHERE user_id NOT IN (SELECT user_id FROM feed_users)
UNION ALL SELECT 'posts_updated', count(*) FROM feed_posts SEMI JOIN batch USING (post_id, user_id)
UNION ALL SELECT 'posts_inserted', count(*) FROM batch ANTI JOIN feed_posts USING (post_id, user_id)
UNION ALL SELECT 'completed', count(*) FROM raw_documents WHERE sync_ind IN ('N', 'P')
"""

SERIAL_NUMBERS_SQL = f"""
SELECT post_id, user_id, {MAX_SERIAL_SQL} + row_number() OVER (ORDER BY post_id, user_id) AS sl_no
FROM (SELECT post_id, user_id FROM staged_posts WHERE post_id IS NOT NULL AND user_id IS NOT NULL
      EXCEPT SELECT post_id, user_id FROM feed_posts)
"""

STRICT_RUNS_SQL = f"""
WITH {PENDING_ELEMENTS_CTE},
contested AS (
    SELECT post_id, user_id
    FROM (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM elements SEMI JOIN feed_posts USING (post_id, user_id))
    GROUP BY ALL HAVING count(*) > 1),
faulty AS (
    SELECT raw_id FROM elements WHERE has_bad_id
    UNION SELECT raw_id FROM elements JOIN contested USING (post_id, user_id)),
clean AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM elements ANTI JOIN faulty USING (raw_id)),
counts AS (
    SELECT (SELECT count(*) FROM raw_documents WHERE sync_ind IN ('N', 'P')) AS waiting,
           (SELECT count(*) FROM faulty) AS faults,
           (SELECT count(*) FROM feed_users) AS users, (SELECT count(*) FROM feed_posts) AS posts,
           (SELECT count(DISTINCT (user_id, user_name, user_city)) FROM clean
            WHERE user_id NOT IN (SELECT user_id FROM feed_users)) AS new_users,
           (SELECT count(*) FROM clean ANTI JOIN feed_posts USING (post_id, user_id)) AS new_posts)
SELECT 1 AS run_no,
       CASE WHEN waiting = 0 THEN 'STARTED' WHEN faults > 0 THEN 'FAILED' ELSE 'SUCCESS' END
           AS status,
       waiting AS rows_processed, users + if(faults > 0, 0, new_users) AS user_rows,
       posts + if(faults > 0, 0, new_posts) AS post_rows
FROM counts
UNION ALL
SELECT 2, if(faults BETWEEN 1 AND waiting - 1, 'SUCCESS', 'STARTED'),
       if(faults > 0, waiting - faults, 0), users + new_users, posts + new_posts
FROM counts
"""

SUCCESS_ENTRIES_SQL = f"""
SELECT {next_run_sql("delivered_ts")} AS run_timestamp, 'SUCCESS' AS status,
       count(DISTINCT delivery_id) AS rows_processed,
       coalesce(list(post_id ORDER BY post_id) FILTER (post_id IS NOT NULL), [])
           AS affected_post_ids,
       'Processed ' || rows_processed || ' rows' AS message
FROM (SELECT DISTINCT * FROM staged_posts) GROUP BY run_timestamp
"""

REBUILT_POSTS_SQL = f"""
WITH {ALL_ELEMENTS_CTE}
SELECT row_number() OVER (ORDER BY min(run_ts), post_id, user_id) AS sl_no, post_id,
       last(post_title ORDER BY run_ts, raw_id, pos) AS post_title, user_id,
       max(run_ts) AS process_ts, min(run_ts) AS first_run_ts
FROM (SELECT *, {next_run_sql("insert_ts")} AS run_ts FROM elements WHERE reason IS NULL)
GROUP BY post_id, user_id
"""

DEDUPLICATED_POSTS_SQL = """
SELECT min(sl_no) AS sl_no, post_id,
       last(post_title ORDER BY process_ts NULLS FIRST, sl_no) AS post_title, user_id,
       max(process_ts) AS process_ts, count(*) AS merged_rows
FROM feed_posts WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY post_id, user_id
UNION ALL
SELECT *, 1 FROM feed_posts WHERE post_id IS NULL OR user_id IS NULL
"""

MISSING_AUTHORS_SQL = """
WITH orphans AS (
    SELECT user_id, count(*) AS orphan_posts FROM feed_posts ANTI JOIN feed_users USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, orphan_posts, delivery_id IS NOT NULL AS recovered, user_name, user_city
FROM orphans LEFT JOIN staged_posts USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY delivery_id, pos) = 1
"""

RETAINED_VERSIONS_SQL = """
WITH states AS (FROM post_versions UNION ALL FROM feed_posts)
SELECT * FROM (
    SELECT *, (SELECT min(process_ts) FROM states s
               WHERE s.sl_no = v.sl_no AND s.process_ts > v.process_ts) AS replaced_ts
    FROM post_versions v)
WHERE replaced_ts IS NULL OR replaced_ts > TIMESTAMP '2026-01-31'
"""

PUBLISHED_POSTS_SQL = "SELECT * FROM feed_posts"

POST_CHANGES_SQL = """
WITH old AS (
    SELECT sl_no, last(post_title ORDER BY process_ts) AS old_title, true AS existed
    FROM post_versions WHERE process_ts <= TIMESTAMP '2026-04-24' GROUP BY sl_no)
SELECT p.*, CASE WHEN existed IS NULL THEN 'INSERT'
                 WHEN post_title IS DISTINCT FROM old_title THEN 'UPDATE'
                 ELSE 'REFRESH' END AS change_type, old_title
FROM feed_posts p LEFT JOIN old USING (sl_no) WHERE process_ts > TIMESTAMP '2026-04-24'
"""

PANEL_TOTALS_SQL = f"""
WITH {USER_POSTS_CTE},
chosen AS (
    FROM user_posts WHERE user_name = (
        SELECT user_name FROM user_posts WHERE user_name IS NOT NULL
        GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1))
SELECT 'kpi' AS panel, 'total_users' AS label, count(DISTINCT user_id) AS total FROM user_posts
UNION ALL SELECT 'kpi', 'total_posts', count(post_id) FROM user_posts
UNION ALL SELECT 'kpi', 'active_cities', count(DISTINCT user_city) FROM user_posts
UNION ALL SELECT 'filter', user_name, count(*) FROM chosen GROUP BY user_name
UNION ALL SELECT 'city', user_city, count(DISTINCT user_id) FROM chosen
          WHERE user_city IS NOT NULL GROUP BY user_city
UNION ALL SELECT 'time', bin::VARCHAR, count(*) FROM {binned_sql("chosen")} GROUP BY bin
"""

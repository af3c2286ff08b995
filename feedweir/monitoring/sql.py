"""Reference DuckDB queries that the tests compare the monitoring reports against."""

from feedweir.operators.sql import (
    ALL_ELEMENTS_CTE,
    IS_HTTP_OK,
    ELEMENT_COLUMNS_SQL,
    IS_EMPTY_PAYLOAD,
    NOW_SQL,
    array_length_sql,
    elements_cte_sql,
    is_json_sql,
    try_cast_json_sql,
    try_cast_bigint_sql,
)

POLL_HEALTH_SQL = f"""
WITH polls AS (
    SELECT url, date_trunc('second', polled_ts) AS second,
           date_diff('s', lag(second) OVER (PARTITION BY url ORDER BY polled_ts), second) AS gap,
           CASE WHEN http_status IS NULL THEN 1 WHEN NOT ({IS_HTTP_OK}) THEN 2
                WHEN NOT {is_json_sql("body")} THEN 3 WHEN {IS_EMPTY_PAYLOAD} THEN 4 ELSE 5 END AS class
    FROM api_responses)
SELECT url, count(*) AS polls, count(*) FILTER (class = 1) AS unreachable,
       count(*) FILTER (class = 2) AS http_errors, count(*) FILTER (class = 3) AS invalid_json,
       count(*) FILTER (class = 4) AS empty_payloads, count(*) FILTER (class = 5) AS saved,
       max(gap) AS longest_gap_seconds, count(*) - count(DISTINCT second) AS same_second_polls
FROM polls GROUP BY url
"""

PAYLOAD_CHANGES_SQL = f"""
WITH usable AS (
    SELECT *, lag(poll_id) OVER (PARTITION BY url ORDER BY polled_ts, poll_id) AS previous_poll_id
    FROM api_responses WHERE {IS_HTTP_OK} AND {array_length_sql("body")} > 0),
ids AS (
    SELECT DISTINCT poll_id AS poll, {try_cast_bigint_sql("(element->>'$.postId')")} AS id
    FROM (SELECT poll_id, unnest(json_extract({try_cast_json_sql("body")}, '$[*]')) AS element FROM usable)
    WHERE id IS NOT NULL),
sizes AS (
    SELECT *, (SELECT count(*) FROM ids WHERE poll = poll_id) AS post_ids,
           (SELECT count(*) FROM ids WHERE poll = previous_poll_id) AS before,
           (SELECT count(*) FROM ids a JOIN ids b USING (id)
            WHERE a.poll = poll_id AND b.poll = previous_poll_id) AS kept
    FROM usable)
SELECT poll_id, url, previous_poll_id, post_ids, post_ids - kept AS added, before - kept AS dropped
FROM sizes
"""

INGEST_STATUS_SQL = """
WITH files AS (
    SELECT *, filename IN (SELECT filename FROM raw_documents) AS loaded
    FROM stage_files WHERE content <> '')
SELECT count(*) AS staged_files, count(*) FILTER (loaded) AS loaded_files,
       count(*) FILTER (NOT loaded) AS pending_files,
       (SELECT max(insert_ts) FROM raw_documents JOIN files USING (filename)) AS last_load_ts,
       min(modified_ts) FILTER (NOT loaded) AS oldest_pending_ts
FROM files
"""

DUPLICATE_FILES_SQL = """
SELECT filename, modified_ts,
       first_value(filename) OVER (PARTITION BY content ORDER BY modified_ts, filename)
           AS original_filename
FROM stage_files WHERE content <> '' QUALIFY filename <> original_filename
"""

LOAD_DELAY_SQL = r"""
SELECT insert_ts::DATE AS load_day, count(*) AS files, count(*) - count(delay) AS undated_files,
       count(*) FILTER (delay > 300) AS late_files, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds
FROM (SELECT insert_ts, epoch(date_trunc('second', insert_ts))::BIGINT - TRY_CAST(regexp_extract(
                 split_part(filename, '/', -1), '^data_([0-9]{1,11})\.json$', 1) AS BIGINT) AS delay
      FROM raw_documents)
GROUP BY load_day
"""

PENDING_BACKLOG_SQL = f"""
SELECT sync_ind, sync_ind IN ('N', 'P') AS pending, count(*) AS documents,
       coalesce(sum({array_length_sql("json_file")}), 0)::BIGINT AS elements,
       min(insert_ts) AS oldest_insert_ts, max(insert_ts) AS newest_insert_ts
FROM raw_documents GROUP BY sync_ind
"""

RAW_CHANGES_SQL = """
SELECT id, CASE WHEN b.filename IS NULL THEN 'INSERT' WHEN a.filename IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS change_type,
       coalesce(a.filename, b.filename) AS filename, b.sync_ind AS old_sync_ind,
       a.sync_ind AS new_sync_ind
FROM raw_snapshot b FULL JOIN raw_documents a USING (id)
WHERE a.filename IS DISTINCT FROM b.filename OR a.sync_ind IS DISTINCT FROM b.sync_ind
"""

FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {ALL_ELEMENTS_CTE},
fields(raw_id, insert_ts, field_path, content) AS (
    SELECT raw_id, insert_ts, NULL::VARCHAR, element FROM untyped
    UNION ALL
    SELECT raw_id, insert_ts, concat_ws('.', field_path, child.key), child.value
    FROM fields, json_each(content) child WHERE json_type(content) = 'OBJECT')
SELECT field_path,
       CASE coalesce(json_type(content), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT raw_id) AS documents,
       min(insert_ts) AS first_seen_ts, max(insert_ts) AS last_seen_ts,
       field_path IN ('postId', 'title', 'user', 'user.userId', 'user.name', 'user.city')
           AS known_field
FROM fields WHERE field_path IS NOT NULL GROUP BY ALL
"""

MERGE_ACTIONS_SQL = f"""
WITH source AS (
    SELECT post_id, user_id, count(*) AS n
    FROM (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM staged_posts) GROUP BY ALL),
target AS (SELECT post_id, user_id, count(*) AS n FROM feed_posts GROUP BY ALL)
SELECT post_id, user_id,
       CASE WHEN t.n IS NULL THEN 'insert' WHEN s.n IS NULL THEN 'keep' ELSE 'update' END
           AS merge_action,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
FROM source s FULL JOIN target t USING (post_id, user_id)
"""

MERGE_CONFLICTS_SQL = """
SELECT post_id, user_id, count(DISTINCT [post_title, user_name, user_city]) AS variants,
       count(DISTINCT [post_title]) AS titles,
       if(EXISTS (FROM feed_posts p WHERE p.post_id = s.post_id AND p.user_id = s.user_id),
          'fails_merge', 'inserts_duplicates') AS effect,
       last(post_title ORDER BY delivery_id, pos) AS latest_title
FROM staged_posts s WHERE post_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY post_id, user_id HAVING variants > 1
"""

# Maps each check name to the FROM clause whose rows it counts.
TABLE_CHECK_SOURCES = {
    "raw_rows": "raw_documents",
    "staged_rows": "staged_posts",
    "user_rows": "feed_users",
    "post_rows": "feed_posts",
    "log_rows": "run_log",
    "raw_new": "raw_documents WHERE sync_ind = 'N'",
    "raw_claimed": "raw_documents WHERE sync_ind = 'P'",
    "raw_done": "raw_documents WHERE sync_ind = 'Y'",
    "files_loaded_twice": "(SELECT 1 FROM raw_documents GROUP BY filename HAVING count(*) > 1)",
    "duplicate_user_ids": "(SELECT 1 FROM feed_users GROUP BY user_id HAVING count(user_id) > 1)",
    "null_user_ids": "feed_users WHERE user_id IS NULL",
    "duplicate_post_keys": """(SELECT 1 FROM feed_posts GROUP BY post_id, user_id
                               HAVING count(post_id) > 1 AND count(user_id) > 1)""",
    "null_post_keys": "feed_posts WHERE post_id IS NULL OR user_id IS NULL",
    "orphan_posts": "feed_posts ANTI JOIN feed_users USING (user_id) WHERE user_id IS NOT NULL",
    "undated_posts": "feed_posts WHERE process_ts IS NULL",
    "failed_runs": "run_log WHERE status = 'FAILED'",
}

TABLE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS total FROM {source}"
    for name, source in TABLE_CHECK_SOURCES.items()
)

DUPLICATE_USERS_SQL = """
SELECT *, (user_rows - 1) * dated_posts AS extra_report_rows
FROM (SELECT user_id, count(*) AS user_rows, count(DISTINCT [user_name, user_city]) AS profiles,
             (SELECT count(process_ts) FROM feed_posts p WHERE p.user_id = u.user_id) AS dated_posts
      FROM feed_users u GROUP BY user_id HAVING count(user_id) > 1)
"""

CITY_SPELLINGS_SQL = """
SELECT user_city, user_rows, first_value(user_city) OVER city AS usual_city,
       first_value(user_rows) OVER city AS usual_rows
FROM (SELECT user_city, count(*) AS user_rows FROM feed_users GROUP BY user_city)
WINDOW city AS (PARTITION BY lower(trim(user_city, ' ')) ORDER BY user_rows DESC, user_city)
QUALIFY user_city <> usual_city
"""

RECONCILIATION_SQL = f"""
WITH {elements_cte_sql("sync_ind = 'Y'")},
latest AS (
    SELECT post_id, user_id, raw_id, post_title AS raw_title FROM elements WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) = 1)
SELECT post_id, user_id, if(count(sl_no) = 0, 'missing', 'title_differs') AS finding, raw_id,
       raw_title
FROM latest LEFT JOIN feed_posts USING (post_id, user_id)
GROUP BY post_id, user_id, raw_id, raw_title
HAVING count(sl_no) FILTER (post_title IS NOT DISTINCT FROM raw_title) = 0
"""

SNAPSHOT_CHANGES_SQL = """
WITH copies AS (
    SELECT snapshot_ts, list_distinct(list(user_id)) AS ids FROM user_snapshots GROUP BY ALL),
pairs AS (SELECT *, lag(ids, 1, []) OVER (ORDER BY snapshot_ts) AS before FROM copies)
SELECT snapshot_ts, len(ids) AS users, len(ids) - len(list_intersect(ids, before)) AS added,
       len(before) - len(list_intersect(ids, before)) AS removed
FROM pairs
"""

RECENT_ENTRIES_SQL = f"""
SELECT * FROM run_log
WHERE procedure_name = 'sync_posts' AND run_timestamp >= {NOW_SQL} - INTERVAL 1 HOUR
"""

RUN_OUTCOMES_SQL = """
WITH log AS (
    SELECT *, row_number() OVER (PARTITION BY procedure_name ORDER BY run_timestamp, log_id) AS n
    FROM run_log)
SELECT s.log_id AS start_log_id, s.procedure_name, s.run_timestamp AS started_ts,
       e.log_id AS end_log_id, coalesce(e.status, 'NO_END') AS outcome,
       date_diff('second', s.run_timestamp, e.run_timestamp) AS elapsed_seconds,
       CASE e.status WHEN 'SUCCESS' THEN 'Processed ' || coalesce(e.rows_processed, 0) || ' rows'
                     WHEN 'FAILED' THEN 'Failed: ' || e.error_message ELSE '' END AS message
FROM log s LEFT JOIN log e
    ON e.procedure_name = s.procedure_name AND e.n = s.n + 1 AND e.status IN ('SUCCESS', 'FAILED')
WHERE s.status = 'STARTED'
"""

SCHEDULE_GAPS_SQL = """
SELECT *, date_diff('second', last_start_ts, resumed_ts) AS gap_seconds,
       floor(gap_seconds / 300 + 0.5)::BIGINT - 1 AS missed_runs
FROM (SELECT procedure_name, run_timestamp AS last_start_ts,
             lead(run_timestamp) OVER (PARTITION BY procedure_name ORDER BY run_timestamp)
                 AS resumed_ts
      FROM run_log WHERE status = 'STARTED')
WHERE missed_runs > 0
"""

RUN_HEALTH_SQL = """
SELECT procedure_name, run_timestamp::DATE AS run_day,
       count(*) FILTER (status = 'STARTED') AS started, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate,
       coalesce(sum(rows_processed) FILTER (ok), 0)::BIGINT AS documents,
       coalesce(sum(len(affected_post_ids)) FILTER (ok), 0)::BIGINT AS post_ids,
       avg(duration_seconds) FILTER (ok AND isfinite(duration_seconds)) AS mean_seconds,
       max(duration_seconds) FILTER (ok AND isfinite(duration_seconds)) AS max_seconds
FROM (SELECT *, status = 'SUCCESS' AS ok FROM run_log) GROUP BY procedure_name, run_day
"""

FAILURE_STREAKS_SQL = """
WITH ends AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
                  PARTITION BY procedure_name ORDER BY run_timestamp, log_id) AS successes
    FROM run_log WHERE status IN ('SUCCESS', 'FAILED')),
streaks AS (
    SELECT procedure_name, successes + 1 AS successes,
           first(log_id ORDER BY run_timestamp, log_id) AS first_log_id,
           min(run_timestamp) AS first_failed_ts,
           first(error_message ORDER BY run_timestamp, log_id) AS first_error,
           count(*) AS failures, max(rows_processed) AS max_backlog
    FROM ends WHERE status = 'FAILED' GROUP BY ALL)
SELECT procedure_name, first_log_id, first_failed_ts, first_error, failures, max_backlog,
       run_timestamp AS recovered_ts,
       date_diff('second', first_failed_ts, run_timestamp) AS outage_seconds
FROM streaks LEFT JOIN (FROM ends WHERE status = 'SUCCESS') USING (procedure_name, successes)
"""

FAILURE_CAUSES_SQL = r"""
SELECT if(coded, error_message[11:15], 'unknown') AS sql_state, count(*) AS failures,
       count(DISTINCT procedure_name) AS procedures, min(run_timestamp) AS first_ts,
       max(run_timestamp) AS last_ts,
       last(if(coded, error_message[26:], error_message) ORDER BY run_timestamp, log_id)
           AS latest_error
FROM (SELECT *, regexp_matches(error_message, '^SQLSTATE: [0-9A-Z]{5} \| Error: ') AS coded
      FROM run_log WHERE status = 'FAILED')
GROUP BY sql_state
"""

POST_LINEAGE_SQL = """
SELECT post_id, count(*) AS mentions, count(DISTINCT log_id) AS runs,
       min(run_timestamp) AS first_run_ts, max(run_timestamp) AS last_run_ts,
       last(log_id ORDER BY run_timestamp, log_id) AS last_log_id,
       EXISTS (FROM feed_posts p WHERE p.post_id = listed.post_id) AS is_stored
FROM (SELECT log_id, run_timestamp, unnest(affected_post_ids) AS post_id
      FROM run_log WHERE status = 'SUCCESS') listed
WHERE post_id IS NOT NULL GROUP BY post_id
"""

SYNC_WAIT_SQL = """
WITH runs AS (
    SELECT run_timestamp AS synced_ts, min(log_id) AS log_id FROM run_log
    WHERE procedure_name = 'sync_posts' AND status = 'SUCCESS' GROUP BY run_timestamp)
SELECT id, insert_ts, log_id, synced_ts, date_diff('second', insert_ts, synced_ts) AS wait_seconds
FROM raw_documents ASOF LEFT JOIN runs ON insert_ts < synced_ts WHERE sync_ind = 'Y'
"""

POLL_LATENCY_SQL = f"""
WITH documents AS (
    SELECT filename, id AS raw_id, insert_ts AS loaded_ts, {array_length_sql("json_file")} AS posts,
           (SELECT min(run_timestamp) FROM run_log
            WHERE sync_ind = 'Y' AND run_timestamp > insert_ts
              AND procedure_name = 'sync_posts' AND status = 'SUCCESS') AS synced_ts
    FROM raw_documents
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY sync_ind <> 'Y', insert_ts, id) = 1)
SELECT poll_id, url, polled_ts, modified_ts AS staged_ts, raw_id, loaded_ts, synced_ts,
       CASE WHEN synced_ts IS NOT NULL AND posts > 0 THEN 'visible'
            WHEN synced_ts IS NOT NULL THEN 'no_posts' WHEN raw_id IS NOT NULL THEN 'loaded'
            WHEN staged_ts IS NOT NULL THEN 'staged' WHEN stage_path IS NOT NULL THEN 'lost'
            ELSE 'not_saved' END AS outcome,
       if(outcome = 'visible', date_diff('second', polled_ts, synced_ts), NULL) AS latency_seconds
FROM poll_files
LEFT JOIN stage_files ON stage_files.filename = stage_path
LEFT JOIN documents ON documents.filename = stage_path
"""

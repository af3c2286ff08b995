"""Shared SQL fragments for the DuckDB reference queries used in tests.

The `sql` modules express each result as directly as possible, with no regard for scale. Each table
must be registered as a view with the same name.
"""

NOW_SQL = "TIMESTAMP '2026-05-01 00:00:00'"

IS_HTTP_OK = "http_status NOT BETWEEN 400 AND 599"

USER_POSTS_CTE = """user_posts AS (
    SELECT user_id, user_name, user_city, post_id, post_title, process_ts
    FROM feed_users JOIN feed_posts USING (user_id) WHERE process_ts IS NOT NULL)"""

ELEMENT_COLUMNS_SQL = "post_id, post_title, user_id, user_name, user_city"


def is_json_sql(expr: str) -> str:
    return f"coalesce(json_valid({expr}), false)"


def try_cast_json_sql(expr: str) -> str:
    return f"TRY_CAST({expr} AS JSON)"


def array_length_sql(expr: str) -> str:
    json_expr = try_cast_json_sql(expr)
    return f"if(json_type({json_expr}) = 'ARRAY', json_array_length({json_expr})::BIGINT, NULL)"


def try_cast_bigint_sql(expr: str) -> str:
    return f"TRY_CAST(TRY_CAST({expr} AS DECIMAL(38, 0)) AS BIGINT)"


def next_run_sql(timestamp_expr: str) -> str:
    return f"time_bucket(INTERVAL 5 MINUTE, {timestamp_expr}) + INTERVAL 5 MINUTE"


IS_EMPTY_PAYLOAD = f"""(json({try_cast_json_sql("body")})::VARCHAR IN ('[]', '{{}}', 'null', '""', 'false')
    OR coalesce(TRY_CAST(json({try_cast_json_sql("body")})::VARCHAR AS DOUBLE) = 0, false))"""

IS_STAGEABLE = f"{IS_HTTP_OK} AND {is_json_sql('body')} AND NOT {IS_EMPTY_PAYLOAD}"


def elements_cte_sql(condition: str, source_table: str = "raw_documents") -> str:
    """Build the `elements` CTE of typed array elements from raw documents matching `condition`."""
    return f"""
    untyped AS (
        SELECT id AS raw_id, filename, insert_ts, unnest(items) AS element,
               (generate_subscripts(items, 1) - 1)::INT AS pos
        FROM (SELECT *, json_extract({try_cast_json_sql("json_file")}, '$[*]') AS items
              FROM {source_table} WHERE {condition})),
    elements AS (
        SELECT *, element->>'$.postId' AS given_post, element->>'$.user.userId' AS given_user,
               {try_cast_bigint_sql("given_post")} AS post_id, element->>'$.title' AS post_title,
               {try_cast_bigint_sql("given_user")} AS user_id, element->>'$.user.name' AS user_name,
               element->>'$.user.city' AS user_city,
               CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                    WHEN post_id IS NULL AND given_post IS NOT NULL THEN 'bad_post_id'
                    WHEN user_id IS NULL AND given_user IS NOT NULL THEN 'bad_user_id'
                    WHEN post_id IS NULL THEN 'missing_post_id'
                    WHEN user_id IS NULL THEN 'missing_user_id' END AS reason,
               coalesce(reason LIKE 'bad%', false) AS has_bad_id
        FROM untyped)"""


ALL_ELEMENTS_CTE = elements_cte_sql("true")
PENDING_ELEMENTS_CTE = elements_cte_sql("sync_ind IN ('N', 'P')")

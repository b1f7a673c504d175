WITH bodies AS (
    SELECT DISTINCT request_id, received_at, TRY_CAST(body AS JSON) AS doc FROM refresh_requests
), selectors AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           json_extract(doc, '$.client_id') AS selector,
           list_transform(
               CASE WHEN json_type(selector) = 'ARRAY' THEN json_extract(selector, '$[*]')
                    ELSE [selector] END,
               lambda item: CASE WHEN regexp_full_match(item::VARCHAR, '-?[0-9]+|"[0-9]+"')
                                 THEN TRY_CAST(trim(item::VARCHAR, '"') AS BIGINT) END
           ) AS ids
    FROM bodies
)
SELECT request_id, received_at,
       CASE WHEN selector::VARCHAR = '"all"' THEN 'all'
            WHEN list_count(ids) < len(ids) THEN 'invalid'
            WHEN json_type(selector) = 'ARRAY' THEN 'list'
            ELSE 'one' END AS mode,
       CASE WHEN mode IN ('one', 'list') THEN list_sort(list_distinct(ids)) END AS client_ids,
       CASE WHEN NOT is_object THEN 'malformed_body'
            WHEN selector IS NULL OR json_type(selector) = 'NULL' THEN 'missing_client_id'
            WHEN mode = 'invalid' THEN 'bad_client_id' END AS reason
FROM selectors

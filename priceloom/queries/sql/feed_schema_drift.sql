WITH RECURSIVE bodies AS MATERIALIZED (
    SELECT DISTINCT feed, {r: run_id, a: account_id, p: page_no} AS response,
           (fetched_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date,
           TRY_CAST(body AS JSON) AS doc
    FROM api_pages
    WHERE feed IN ('catalog', 'prices', 'suggestions', 'tariffs') AND json_type(doc) = 'OBJECT'
), nodes AS (
    SELECT feed, response, date, '$' AS path, doc FROM bodies
    UNION ALL
    SELECT feed, response, date,
           path || coalesce('.' || unnest(json_keys(doc)), '[]'),
           unnest(CASE json_type(doc) WHEN 'OBJECT' THEN json_extract(doc, '$.*')
                                      ELSE json_extract(doc, '$[*]') END)
    FROM nodes WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
), counted AS (
    SELECT feed, path,
           CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
                WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(doc), 'null')) END AS kind,
           count(*) AS occurrences, count(DISTINCT response) AS responses,
           min(date) AS first_seen, max(date) AS last_seen
    FROM nodes GROUP BY ALL
)
SELECT *, first_seen > min(first_seen) OVER (PARTITION BY feed) AS appeared,
       last_seen < max(last_seen) OVER (PARTITION BY feed) AS vanished,
       nullif(first(kind) OVER (PARTITION BY feed, path
                                ORDER BY kind = 'null', occurrences DESC, kind), 'null') AS usual_kind
FROM counted

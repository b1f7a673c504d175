-- Each distinct response with its outcome, its list of elements and its place in its scan.
WITH bodies AS (
    SELECT DISTINCT * EXCLUDE (body), TRY_CAST(body AS JSON) AS doc,
           feed IN ('catalog', 'prices') AS paged
    FROM api_pages
    WHERE feed IN ('catalog', 'prices', 'suggestions', 'tariffs')
), opened AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           json_extract_string(doc, '$.status') AS status,
           CASE feed WHEN 'catalog' THEN json_extract(doc, '$.result.offerMappingEntries')
                     WHEN 'tariffs' THEN json_extract(doc, '$.result.shopSkus')
                     ELSE json_extract(doc, '$.result.offers') END AS listed
    FROM bodies
), outcomes AS (
    SELECT *,
           CASE WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN NOT is_object THEN 'malformed_body'
                WHEN status = 'ERROR' THEN 'api_error'
                WHEN status IS NULL OR json_type(listed) IS DISTINCT FROM 'ARRAY'
                  OR (paged AND json_type(doc, '$.result.paging') IS DISTINCT FROM 'OBJECT')
                THEN 'malformed_body'
                ELSE 'ok' END AS outcome
    FROM opened
), contents AS (
    SELECT * EXCLUDE (doc, listed),
           CASE WHEN outcome = 'ok' THEN json_extract(listed, '$[*]') END AS elements,
           CASE WHEN outcome = 'ok'
                THEN nullif(json_extract_string(doc, '$.result.paging.nextPageToken'), '')
           END AS next_token
    FROM outcomes
)
SELECT *, len(elements) AS records,
       NOT paged OR count(*) FILTER (next_token IS NULL) OVER earlier = 0 AS reached,
       reached AND outcome = 'ok' AS usable
FROM contents
WINDOW earlier AS (PARTITION BY run_id, account_id, feed ORDER BY page_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

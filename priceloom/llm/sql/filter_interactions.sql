WITH RECURSIVE worded AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
judged AS (
  SELECT part,
    doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
    doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
    concat(
      CASE WHEN len(words) < 100 THEN 'A' END,
      CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
      CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
      CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
      CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
  FROM worded),
orders(filter_order) AS (
  SELECT ''
  UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
  WHERE NOT contains(filter_order, letter)),
fates AS (
  SELECT *, coalesce(list_min([s FOR s IN range(1, 6) IF contains(failed, filter_order[s])]), 6)
    AS leaves_at
  FROM judged, orders WHERE length(filter_order) = 5),
steps AS (
  SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (leaves_at > step) AS kept,
    count(*) FILTER (leaves_at = step) AS removed,
    count(*) FILTER (leaves_at < step AND contains(failed, filter_order[step])) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (leaves_at = step AND good) AS good_lost,
    count(*) FILTER (leaves_at = step AND toxic) AS toxic_lost
  FROM fates, range(1, 6) AS numbers(step) GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps

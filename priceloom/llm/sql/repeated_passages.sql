WITH worded AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
  SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
    unnest([CASE WHEN i + 34 <= len(words) THEN array_to_string(words[i:i + 34], ' ') END
      FOR i IN generate_series(1, len(words))]) AS passage
  FROM worded),
repeated AS (SELECT passage, true AS repeats FROM words GROUP BY passage HAVING count(*) > 1),
judged AS (
  SELECT doc_id, place, word,
    count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
  FROM words LEFT JOIN repeated USING (passage))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id

WITH split AS (
  SELECT doc_id, coalesce(text, '') AS content,
    regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(content, chr(10))
      IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
phrases AS (
  SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS place,
    unnest([words[i:i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS phrase
  FROM split),
repeated AS (SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)

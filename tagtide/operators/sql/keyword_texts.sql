-- Each distinct text with each tracked keyword that it holds as a whole word.
WITH near AS MATERIALIZED (
    SELECT keyword, text
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM posts)
    JOIN (SELECT DISTINCT keyword FROM {{tracked_keywords}}) ON contains(lowered, keyword)
), places AS (
    SELECT *, lower(text) AS lowered, unnest(generate_series(1, length(text))) AS place FROM near
)
SELECT DISTINCT keyword, text
FROM places
WHERE substr(lowered, place, length(keyword)) = keyword
  AND NOT regexp_matches(right(left(lowered, place - 1), 1), '[\pL\pN_]')
  AND NOT regexp_matches(substr(lowered, place + length(keyword), 1), '[\pL\pN_]')

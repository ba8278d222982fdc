-- Hashtags of any length in the archive's uncut, cleaned text.
WITH resolved AS (
    SELECT lang,
           CASE WHEN extended_tweet IS NOT NULL THEN extended_tweet.full_text
                WHEN retweeted_status IS NULL THEN text
                WHEN retweeted_status.extended_tweet IS NULL THEN retweeted_status.text
                ELSE retweeted_status.extended_tweet.full_text END AS uncut
    FROM posts
    WHERE screen_name IS NOT NULL
), cleaned AS (
    SELECT *, replace(regexp_replace(uncut, '[^[:ascii:]]', '', 'g'), chr(10), ' ') AS clean
    FROM resolved
)
SELECT * FROM (SELECT lang, uncut, unnest(string_split(clean, ' ')) AS token FROM cleaned)
WHERE token LIKE '#%'

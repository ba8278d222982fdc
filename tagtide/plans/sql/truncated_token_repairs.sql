WITH resolved AS (
    SELECT text,
           CASE WHEN extended_tweet IS NOT NULL THEN extended_tweet.full_text
                WHEN retweeted_status IS NULL THEN text
                WHEN retweeted_status.extended_tweet IS NULL THEN 'RT - ' || retweeted_status.text
                ELSE 'RT - ' || retweeted_status.extended_tweet.full_text END AS uncut
    FROM posts
), aligned AS (
    SELECT unnest(string_split(text, ' ')) AS cut_token, unnest(string_split(uncut, ' ')) AS whole
    FROM resolved
)
SELECT cut_token,
       CASE WHEN starts_with(whole, left(cut_token, -1)) AND whole NOT LIKE '%…'
            THEN whole END AS whole_token,
       count(*) AS frequency
FROM aligned
WHERE left(cut_token, 1) IN ('#', '@') AND length(cut_token) >= 3 AND cut_token LIKE '%…'
GROUP BY ALL

WITH holders AS (
    SELECT * FROM {{account_names}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY last_seen DESC, user_id DESC) = 1
), spellings AS (
    SELECT token, count(*) AS uses FROM {{post_tokens}} WHERE kind = 'mention' GROUP BY token
)
SELECT user_id, current_name, sum(uses)::BIGINT AS frequency, count(*) AS spellings,
       max(uses) AS top_frequency
FROM spellings
JOIN holders ON name = nullif(lower(regexp_extract(token, '^@([A-Za-z0-9_]+)', 1)), '')
GROUP BY user_id, current_name

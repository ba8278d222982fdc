-- Each subscription's usable keywords, in lower case.
SELECT DISTINCT subscription_id, lower(written) AS keyword
FROM (SELECT subscription_id, unnest(keywords) AS written FROM subscriptions)
WHERE written <> ''

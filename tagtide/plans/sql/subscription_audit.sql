WITH served AS (
    SELECT subscription_id, count(*) AS deliveries, max(received_at) AS last_delivery,
           list([post_id, epoch_us(received_at)] ORDER BY post_id, received_at) AS contents
    FROM {{subscription_matches}}
    GROUP BY subscription_id
), compared AS (
    SELECT *, min(subscription_id) OVER (PARTITION BY contents) AS first_id FROM served
)
SELECT subscription_id, coalesce(deliveries, 0) AS deliveries, last_delivery,
       nullif(first_id, subscription_id) AS same_as
FROM subscriptions
LEFT JOIN compared USING (subscription_id)

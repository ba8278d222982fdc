SELECT subscription_id, post_id, received_at, by_keyword FROM {{subscription_matches}}

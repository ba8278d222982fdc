-- Every hashtag occurrence, with all columns of its post.
SELECT * FROM {{post_tokens}} WHERE kind = 'hashtag'

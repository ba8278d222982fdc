SELECT post_id, received_at, text,
       regexp_matches(lower(text), '(^|[^\pL\pN_])vaccine($|[^\pL\pN_])') IS TRUE AS by_keyword,
       (lon BETWEEN -122.75 AND -121.75 AND lat BETWEEN 36.8 AND 37.8) IS TRUE AS by_box
FROM posts
WHERE lang = 'en' AND (by_keyword OR by_box)

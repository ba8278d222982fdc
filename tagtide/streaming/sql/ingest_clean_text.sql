SELECT * FROM {{cleaned_feed}}

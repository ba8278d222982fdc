SELECT * FROM {{account_names}}

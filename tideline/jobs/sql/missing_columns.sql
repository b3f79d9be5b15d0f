SELECT * FROM lacking_columns

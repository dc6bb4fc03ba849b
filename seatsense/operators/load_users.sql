-- The users table in its declared schema, every row.
SELECT user_id, age_group, gender FROM users

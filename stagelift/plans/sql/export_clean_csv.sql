-- The active leads without U+0000.
SELECT * FROM {{cleaned_target}} WHERE is_active

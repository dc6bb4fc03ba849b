-- Every user's standard gender label.
SELECT user_id,
       CASE WHEN gender IS NULL THEN 'NONE'
            WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성'
            WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성'
            ELSE upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END AS gender_label
FROM users ORDER BY user_id

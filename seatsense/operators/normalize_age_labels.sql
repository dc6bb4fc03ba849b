-- Every user's standard age label: the first two digits plus '대' when they end in 0, else the stripped text.
SELECT user_id,
       CASE WHEN age_group IS NULL THEN 'None'
            WHEN right(regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0'
            THEN regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대'
            ELSE regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS age_label
FROM users ORDER BY user_id

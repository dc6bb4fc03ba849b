-- Share of users per standard (age, gender) pair; labels standardised before counting.
WITH g AS (SELECT CASE WHEN age_group IS NULL THEN 'None' WHEN right(regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대' ELSE regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS age_label, CASE WHEN gender IS NULL THEN 'NONE' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END AS gender_label, count(*)::HUGEINT AS c
           FROM users GROUP BY 1, 2),
     t AS (SELECT sum(c) AS total FROM g)
SELECT age_label, gender_label, c::BIGINT AS users, ((2000 * c + total) // (2 * total))::DOUBLE / 10 AS ratio
FROM g, t ORDER BY age_label, gender_label

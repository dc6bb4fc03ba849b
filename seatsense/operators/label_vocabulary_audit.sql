-- Every raw age and gender spelling, its standard label and how many users carry it.
SELECT 'age_group' AS field, age_group AS raw, CASE WHEN age_group IS NULL THEN 'None' WHEN right(regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대' ELSE regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS standard, count(*)::BIGINT AS users,
       coalesce(CASE WHEN age_group IS NULL THEN 'None' WHEN right(regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대' ELSE regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END <> age_group, true) AS changed
FROM users GROUP BY age_group
UNION ALL
SELECT 'gender' AS field, gender AS raw, CASE WHEN gender IS NULL THEN 'NONE' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END AS standard, count(*)::BIGINT AS users,
       coalesce(CASE WHEN gender IS NULL THEN 'NONE' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성' WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END <> gender, true) AS changed
FROM users GROUP BY gender
ORDER BY field, raw NULLS FIRST

-- Share of users per standard gender label: raw shares rounded, then merged.
WITH g AS (SELECT upper(gender) AS k, min(gender) AS sp, count(*)::HUGEINT AS c FROM users GROUP BY 1),
     t AS (SELECT sum(c) AS total FROM g),
     r AS (SELECT CASE WHEN sp IS NULL THEN 'NONE' WHEN upper(regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성' WHEN upper(regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE upper(regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END AS gender, (2000 * c + total) // (2 * total) AS tenths FROM g, t)
SELECT gender, sum(tenths)::DOUBLE / 10 AS ratio FROM r GROUP BY 1 ORDER BY gender

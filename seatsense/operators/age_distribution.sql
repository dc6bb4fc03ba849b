-- Share of users per standard age label: raw shares rounded, then merged.
WITH g AS (SELECT upper(age_group) AS k, min(age_group) AS sp, count(*)::HUGEINT AS c FROM users GROUP BY 1),
     t AS (SELECT sum(c) AS total FROM g),
     r AS (SELECT CASE WHEN sp IS NULL THEN 'None' WHEN right(regexp_extract(regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대' ELSE regexp_replace(sp, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS age_group, (2000 * c + total) // (2 * total) AS tenths FROM g, t)
SELECT age_group, sum(tenths)::DOUBLE / 10 AS ratio FROM r GROUP BY 1 ORDER BY age_group

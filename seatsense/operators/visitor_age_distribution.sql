-- Share of successful bookings by the booker's standard age label ('None' when unmatched).
WITH b AS (SELECT r.party_size, CASE WHEN u.user_id IS NULL THEN 'None' ELSE CASE WHEN u.age_group IS NULL THEN 'None' WHEN right(regexp_extract(regexp_replace(u.age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(regexp_replace(u.age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대' ELSE regexp_replace(u.age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END END AS age_label
           FROM reservations r LEFT JOIN users u ON r.user_id = u.user_id
           WHERE upper(r.status) = 'SUCCESS'),
     g AS (SELECT age_label, count(*)::HUGEINT AS c, sum(party_size)::BIGINT AS visitors FROM b GROUP BY 1),
     t AS (SELECT sum(c) AS total FROM g)
SELECT age_label, c::BIGINT AS bookings, visitors, ((2000 * c + total) // (2 * total))::DOUBLE / 10 AS ratio
FROM g, t ORDER BY age_label

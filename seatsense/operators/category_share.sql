-- Share of bookings per raw status label, compared case-insensitively.
WITH g AS (SELECT upper(status) AS k, min(status) AS label, count(*)::HUGEINT AS c FROM reservations GROUP BY 1),
     t AS (SELECT sum(c) AS total FROM g)
SELECT label, c::BIGINT AS count, ((2000 * c + total) // (2 * total))::DOUBLE / 10 AS ratio
FROM g, t ORDER BY label NULLS FIRST

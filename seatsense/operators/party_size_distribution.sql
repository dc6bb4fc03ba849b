-- Successful bookings per party size, most frequent first; NULL size shown as 0.
WITH g AS (SELECT party_size, count(*)::HUGEINT AS c FROM reservations WHERE upper(status) = 'SUCCESS' GROUP BY party_size),
     t AS (SELECT sum(c) AS total FROM g)
SELECT coalesce(party_size, 0)::INTEGER AS party_size, c::BIGINT AS count,
       ((2000 * c + total) // (2 * total))::DOUBLE / 10 AS ratio
FROM g, t
ORDER BY c DESC, coalesce(party_size, 0), party_size IS NULL

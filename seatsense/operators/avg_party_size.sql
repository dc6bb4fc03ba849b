-- Mean party size of successful bookings, rounded half away from zero.
SELECT coalesce((sign(s) * ((2 * abs(s) * 10 + n) // (2 * n)))::DOUBLE / 10, 0.0) AS avg_party_size
FROM (SELECT sum(party_size)::HUGEINT AS s, nullif(count(party_size), 0)::HUGEINT AS n
      FROM reservations WHERE upper(status) = 'SUCCESS')

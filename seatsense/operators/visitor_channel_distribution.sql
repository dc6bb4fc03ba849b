-- Share of successful bookings by the booker's sign-up channel ('None' when the user is unknown).
WITH b AS (SELECT r.party_size,
                  coalesce(upper(regexp_replace(u.signup_channel, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'None') AS channel
           FROM reservations r LEFT JOIN users u ON r.user_id = u.user_id
           WHERE upper(r.status) = 'SUCCESS'),
     g AS (SELECT channel, count(*)::HUGEINT AS c, sum(party_size)::BIGINT AS visitors FROM b GROUP BY 1),
     t AS (SELECT sum(c) AS total FROM g)
SELECT channel, c::BIGINT AS bookings, visitors, ((2000 * c + total) // (2 * total))::DOUBLE / 10 AS ratio
FROM g, t ORDER BY channel

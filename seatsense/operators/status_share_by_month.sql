-- Booking outcome mix per month, statuses compared case-insensitively.
WITH g AS (SELECT strftime(reservation_date, '%Y-%m') AS month, upper(status) AS k, min(status) AS status,
                  count(*)::HUGEINT AS b
           FROM reservations GROUP BY 1, 2)
SELECT month, status, b::BIGINT AS bookings,
       ((2000 * b + sum(b) OVER (PARTITION BY month)) // (2 * sum(b) OVER (PARTITION BY month)))::DOUBLE / 10 AS ratio
FROM g ORDER BY month NULLS FIRST, status NULLS FIRST

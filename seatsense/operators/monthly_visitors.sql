-- Visitors per month of successful bookings.
SELECT strftime(reservation_date, '%Y-%m') AS month, coalesce(sum(party_size), 0)::BIGINT AS total_visitors
FROM reservations WHERE upper(status) = 'SUCCESS'
GROUP BY 1 ORDER BY month NULLS FIRST

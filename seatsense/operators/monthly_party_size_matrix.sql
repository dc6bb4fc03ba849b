-- Successful bookings and visitors per month and party size.
SELECT strftime(reservation_date, '%Y-%m') AS month, party_size, count(*)::BIGINT AS bookings,
       coalesce(sum(party_size), 0)::BIGINT AS visitors
FROM reservations WHERE upper(status) = 'SUCCESS'
GROUP BY 1, 2 ORDER BY month NULLS FIRST, party_size NULLS FIRST

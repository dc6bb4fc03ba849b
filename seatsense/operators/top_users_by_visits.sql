-- The 100 users with the most visitors from successful bookings.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY visitors DESC, bookings DESC, user_id)::INTEGER AS rank, user_id, visitors, bookings
  FROM (SELECT user_id, coalesce(sum(party_size), 0)::BIGINT AS visitors, count(*)::BIGINT AS bookings
        FROM reservations WHERE upper(status) = 'SUCCESS' AND user_id IS NOT NULL GROUP BY user_id))
WHERE rank <= 100 ORDER BY rank

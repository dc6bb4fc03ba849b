-- Per month of change and operation: changes and distinct bookings touched.
WITH c AS (SELECT DISTINCT * FROM reservation_changes)
SELECT strftime(changed_at, '%Y-%m') AS month, op, count(*)::BIGINT AS changes, count(DISTINCT reservation_id)::BIGINT AS bookings
FROM c GROUP BY 1, 2 ORDER BY 1, 2

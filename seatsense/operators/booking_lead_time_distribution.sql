-- Bookings per whole-day lead time.
SELECT (reservation_date - CAST(created_at AS DATE))::INTEGER AS lead_days, count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE upper(status) = 'SUCCESS')::BIGINT AS successful
FROM reservations GROUP BY 1 ORDER BY lead_days NULLS FIRST

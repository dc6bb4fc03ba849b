-- Sold-out slots per hour-wide bucket of minutes to sell out.
SELECT floor(date_sub('minute', created_at, updated_at) / 60.0)::BIGINT AS bucket, count(*)::BIGINT AS slots
FROM reservation_slots
WHERE upper(status) = 'SOLD_OUT'
GROUP BY 1
ORDER BY bucket NULLS FIRST

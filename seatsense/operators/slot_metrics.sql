-- Per-slot demand measures.
SELECT slot_id,
       CASE WHEN max_capacity > 0
            THEN 100.0::DOUBLE * (max_capacity::BIGINT - remaining_capacity) / max_capacity END AS occupancy,
       CASE WHEN upper(status) = 'SOLD_OUT' THEN 1 ELSE 0 END::INTEGER AS sold_out,
       date_sub('minute', created_at, updated_at)::BIGINT AS sellout_minutes,
       CASE WHEN upper(status) = 'SOLD_OUT' AND created_at IS NOT NULL AND updated_at IS NOT NULL
            THEN greatest(0.0::DOUBLE, 100.0::DOUBLE * (1.0::DOUBLE - date_sub('minute', created_at, updated_at) / 540.0::DOUBLE))
            ELSE 0.0::DOUBLE END AS speed
FROM reservation_slots
ORDER BY slot_id

-- The reservation_slots table in its declared schema, every row.
SELECT slot_id, reservation_date, reservation_time, max_capacity, remaining_capacity, status, created_at, updated_at FROM reservation_slots

-- The reservations table in its declared schema, every row.
SELECT reservation_id, user_id, slot_id, reservation_date, party_size, status, created_at FROM reservations

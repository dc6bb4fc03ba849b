-- The booking export without repeated deliveries (copies are identical).
SELECT DISTINCT * FROM reservations ORDER BY reservation_id

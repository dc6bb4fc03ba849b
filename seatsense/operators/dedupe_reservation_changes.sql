-- The booking change log without repeated deliveries (copies are identical).
SELECT DISTINCT * FROM reservation_changes ORDER BY change_id

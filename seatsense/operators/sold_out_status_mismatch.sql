-- Slots whose status and seat figures disagree about being sold out.
SELECT slot_id, by_status, by_seats FROM (
  SELECT slot_id,
         coalesce(upper(status) = 'SOLD_OUT', false) AS by_status,
         coalesce(max_capacity > 0 AND remaining_capacity = 0, false) AS by_seats
  FROM reservation_slots)
WHERE by_status <> by_seats
ORDER BY slot_id

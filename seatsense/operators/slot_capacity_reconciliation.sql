-- Seats booked by successful bookings against seats a slot reports as taken.
WITH b AS (SELECT slot_id, sum(party_size)::BIGINT AS booked
           FROM (SELECT DISTINCT reservation_id, slot_id, party_size FROM reservations
                 WHERE upper(status) = 'SUCCESS' AND slot_id IS NOT NULL)
           GROUP BY slot_id)
SELECT s.slot_id, (s.max_capacity - s.remaining_capacity)::INTEGER AS reported_taken,
       coalesce(b.booked, 0)::BIGINT AS booked_seats,
       (coalesce(b.booked, 0) - (s.max_capacity - s.remaining_capacity))::BIGINT AS gap
FROM reservation_slots s LEFT JOIN b ON s.slot_id = b.slot_id
ORDER BY s.slot_id

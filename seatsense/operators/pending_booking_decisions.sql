-- Pending bookings decided one after another per slot, by the time they were made.
WITH RECURSIVE last AS (
  SELECT * FROM reservation_changes
  QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY changed_at DESC, change_id DESC) = 1),
base AS (SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id) = 1),
pending AS (
  SELECT reservation_id, base.slot_id, base.created_at,
         CASE WHEN last.op IS NULL THEN base.party_size ELSE last.party_size END AS party_size
  FROM base FULL JOIN last USING (reservation_id)
  WHERE coalesce(upper(last.op), '') <> 'DELETE'
    AND upper(CASE WHEN last.op IS NULL THEN base.status ELSE last.status END) = 'PENDING'),
updated AS (
  SELECT * FROM slot_updates QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY changed_at DESC, update_id DESC) = 1),
seats AS (
  SELECT s.slot_id, CASE WHEN u.slot_id IS NULL THEN s.remaining_capacity ELSE u.remaining_capacity END AS remaining,
         CASE WHEN u.slot_id IS NULL THEN s.status ELSE u.status END AS status
  FROM reservation_slots s LEFT JOIN updated u ON s.slot_id = u.slot_id),
queue AS (
  SELECT p.*, CASE WHEN remaining > 0 AND upper(status) = 'AVAILABLE' THEN remaining ELSE 0 END AS free,
         row_number() OVER (PARTITION BY p.slot_id ORDER BY created_at, reservation_id) AS n
  FROM pending p JOIN seats USING (slot_id)),
decided AS (
  SELECT reservation_id, slot_id, party_size, n, coalesce(party_size BETWEEN 1 AND free, false) AS confirmed,
         CASE WHEN party_size BETWEEN 1 AND free THEN free - party_size ELSE free END AS seats_left
  FROM queue WHERE n = 1
  UNION ALL
  SELECT q.reservation_id, q.slot_id, q.party_size, q.n, coalesce(q.party_size BETWEEN 1 AND d.seats_left, false),
         CASE WHEN q.party_size BETWEEN 1 AND d.seats_left THEN d.seats_left - q.party_size ELSE d.seats_left END
  FROM decided d JOIN queue q ON q.slot_id = d.slot_id AND q.n = d.n + 1)
SELECT p.reservation_id, p.slot_id, p.party_size, coalesce(confirmed, false) AS confirmed, seats_left
FROM pending p LEFT JOIN decided d ON p.reservation_id = d.reservation_id

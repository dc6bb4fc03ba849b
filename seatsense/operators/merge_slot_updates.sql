-- The slot table with the latest update of each known slot applied.
WITH u AS (SELECT DISTINCT * FROM slot_updates),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slot_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT s.slot_id, s.max_capacity,
       CASE WHEN last.slot_id IS NULL THEN s.remaining_capacity ELSE last.remaining_capacity END AS remaining_capacity,
       CASE WHEN last.slot_id IS NULL THEN s.status ELSE last.status END AS status,
       CASE WHEN last.slot_id IS NULL THEN s.updated_at ELSE last.changed_at END AS updated_at
FROM reservation_slots s LEFT JOIN last ON s.slot_id = last.slot_id
ORDER BY 1

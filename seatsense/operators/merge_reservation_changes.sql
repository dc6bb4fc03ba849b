-- Each booking's current state: the export upserted with the latest change per booking.
WITH base AS (SELECT DISTINCT reservation_id, user_id, slot_id, reservation_date, party_size, status, updated_at
              FROM reservations),
     c AS (SELECT DISTINCT * FROM reservation_changes),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c) WHERE rn = 1)
SELECT coalesce(base.reservation_id, last.reservation_id) AS reservation_id, base.user_id, base.slot_id, base.reservation_date,
       CASE WHEN last.reservation_id IS NULL THEN base.party_size ELSE last.party_size END AS party_size,
       CASE WHEN last.reservation_id IS NULL THEN base.status ELSE last.status END AS status,
       CASE WHEN last.reservation_id IS NULL THEN base.updated_at ELSE last.changed_at END AS updated_at
FROM base FULL OUTER JOIN last ON base.reservation_id = last.reservation_id
WHERE last.reservation_id IS NULL OR upper(last.op) <> 'DELETE'
ORDER BY 1

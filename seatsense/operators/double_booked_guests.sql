-- All pairs of current successful bookings of one guest that start less than two hours apart.
WITH base AS (SELECT DISTINCT reservation_id, user_id, slot_id, reservation_date, reservation_time, status FROM reservations),
     last AS (SELECT * FROM reservation_changes
              QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY changed_at DESC, change_id DESC) = 1),
     b AS (
  SELECT base.reservation_id AS id, user_id, slot_id,
         date_part('epoch', reservation_date)::BIGINT + date_part('epoch', try_cast(reservation_time AS TIME))::BIGINT AS start
  FROM base LEFT JOIN last ON base.reservation_id = last.reservation_id
  WHERE (last.reservation_id IS NULL OR upper(last.op) <> 'DELETE')
    AND upper(CASE WHEN last.reservation_id IS NULL THEN base.status ELSE last.status END) = 'SUCCESS'
    AND user_id <> 1 AND reservation_date IS NOT NULL
    AND regexp_full_match(reservation_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT x.user_id, x.id AS first_reservation_id, y.id AS second_reservation_id, (y.start - x.start)::INT AS seconds_apart,
       coalesce(x.slot_id = y.slot_id, false) AS same_slot
FROM b AS x JOIN b AS y ON x.user_id = y.user_id AND (x.start, x.id) < (y.start, y.id) AND y.start - x.start < 7200

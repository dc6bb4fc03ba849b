-- Bookings and slots with their logs applied, and each booking's slot and guest looked up.
WITH b AS (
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
), s AS (
-- The slot table with the latest update of each known slot applied.
WITH u AS (SELECT DISTINCT * FROM slot_updates),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slot_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT s.slot_id, s.max_capacity,
       CASE WHEN last.slot_id IS NULL THEN s.remaining_capacity ELSE last.remaining_capacity END AS remaining_capacity,
       CASE WHEN last.slot_id IS NULL THEN s.status ELSE last.status END AS status,
       CASE WHEN last.slot_id IS NULL THEN s.updated_at ELSE last.changed_at END AS updated_at
FROM reservation_slots s LEFT JOIN last ON s.slot_id = last.slot_id
ORDER BY 1
), a AS (
-- Every user's standard age label: the first two digits plus '대' when they end in 0, else the stripped text.
SELECT user_id,
       CASE WHEN age_group IS NULL THEN 'None'
            WHEN right(regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1), 1) = '0'
            THEN regexp_extract(regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{Nd}{2})', 1) || '대'
            ELSE regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS age_label
FROM users ORDER BY user_id
), g AS (
-- Every user's standard gender label.
SELECT user_id,
       CASE WHEN gender IS NULL THEN 'NONE'
            WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('M', 'MALE', '남', '남성') THEN '남성'
            WHEN upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('F', 'FEMALE', '여', '여성') THEN '여성'
            ELSE upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END AS gender_label
FROM users ORDER BY user_id
)
SELECT reservation_id, b.user_id, b.slot_id, v.venue_id, b.reservation_date, b.party_size, b.status,
       coalesce(upper(b.status) = 'SUCCESS', false) AS successful, s.status AS slot_status, s.remaining_capacity,
       coalesce(a.age_label, 'None') AS age_label, coalesce(g.gender_label, 'NONE') AS gender_label
FROM b LEFT JOIN s USING (slot_id) LEFT JOIN reservation_slots AS v ON v.slot_id = b.slot_id
LEFT JOIN a ON a.user_id = b.user_id LEFT JOIN g ON g.user_id = b.user_id

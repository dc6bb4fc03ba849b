-- Visitor figures of groups with at least five guests; smaller ones are put together without gender, then without age.
WITH people AS (SELECT user_id, regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS age, upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS sex FROM users),
labels AS (
  SELECT user_id, CASE WHEN age IS NULL THEN 'None'
                       WHEN right(regexp_extract(age, '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(age, '(\p{Nd}{2})', 1) || '대'
                       ELSE age END AS age_label,
         CASE WHEN sex IS NULL THEN 'NONE' WHEN sex IN ('M', 'MALE', '남', '남성') THEN '남성'
              WHEN sex IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE sex END AS gender_label
  FROM people),
b AS (
  SELECT venue_id, strftime(r.reservation_date, '%Y-%m') AS month, coalesce(age_label, 'None') AS age_label,
         coalesce(gender_label, 'NONE') AS gender_label, r.user_id, party_size
  FROM (SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id) = 1) r
  JOIN reservation_slots s ON r.slot_id = s.slot_id LEFT JOIN labels ON r.user_id = labels.user_id
  WHERE upper(r.status) = 'SUCCESS' AND r.user_id <> 1),
full_groups AS (
  SELECT *, (SELECT count(DISTINCT user_id) FROM b x WHERE (x.venue_id, x.age_label, x.gender_label) = (b.venue_id, b.age_label, b.gender_label)
             AND x.month IS NOT DISTINCT FROM b.month) >= 5 AS enough
  FROM b),
by_age AS (
  SELECT *, (SELECT count(DISTINCT user_id) FROM full_groups x WHERE NOT x.enough AND (x.venue_id, x.age_label) = (f.venue_id, f.age_label)
             AND x.month IS NOT DISTINCT FROM f.month) >= 5 AS enough_by_age
  FROM full_groups f),
placed AS (
  SELECT venue_id, month, CASE WHEN enough OR enough_by_age THEN age_label END AS age_label,
         CASE WHEN enough THEN gender_label END AS gender_label, user_id, party_size
  FROM by_age)
SELECT venue_id, month, age_label, gender_label, count(DISTINCT user_id) AS guests, count(*) AS bookings,
       coalesce(sum(party_size), 0)::BIGINT AS visitors
FROM placed GROUP BY ALL HAVING count(DISTINCT user_id) >= 5

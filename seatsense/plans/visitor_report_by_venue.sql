-- The customer section of the report for every venue, from its successful bookings.
WITH people AS (SELECT user_id, regexp_replace(age_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS age, upper(regexp_replace(gender, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS sex FROM users),
labels AS (
  SELECT user_id, CASE WHEN age IS NULL THEN 'None'
                       WHEN right(regexp_extract(age, '(\p{Nd}{2})', 1), 1) = '0' THEN regexp_extract(age, '(\p{Nd}{2})', 1) || '대'
                       ELSE age END AS age_label,
         CASE WHEN sex IS NULL THEN 'NONE' WHEN sex IN ('M', 'MALE', '남', '남성') THEN '남성'
              WHEN sex IN ('F', 'FEMALE', '여', '여성') THEN '여성' ELSE sex END AS gender_label
  FROM people),
b AS (
  SELECT venue_id, coalesce(age_label, 'None') AS age, coalesce(gender_label, 'NONE') AS gender, party_size
  FROM reservations r JOIN reservation_slots s ON r.slot_id = s.slot_id LEFT JOIN labels ON r.user_id = labels.user_id
  WHERE upper(r.status) = 'SUCCESS'),
totals AS (
  SELECT venue_id, count(*) AS total,
         coalesce(sign(sum(party_size)) * ((abs(sum(party_size)) * 20 + count(party_size)) // (2 * count(party_size))) / 10.0, 0) AS mean
  FROM b GROUP BY venue_id),
ages AS (SELECT venue_id, age, (count(*) * 2000 + any_value(total)) // (2 * any_value(total)) / 10.0 AS ratio
         FROM b JOIN totals USING (venue_id) GROUP BY venue_id, age),
genders AS (SELECT venue_id, gender, (count(*) * 2000 + any_value(total)) // (2 * any_value(total)) / 10.0 AS ratio
            FROM b JOIN totals USING (venue_id) GROUP BY venue_id, gender),
sizes AS (SELECT venue_id, party_size, count(*) AS n, (count(*) * 2000 + any_value(total)) // (2 * any_value(total)) / 10.0 AS ratio
          FROM b JOIN totals USING (venue_id) GROUP BY venue_id, party_size),
a AS (SELECT venue_id, list(row(age, ratio) ORDER BY age) AS age_group, first(age ORDER BY ratio DESC, age) AS top FROM ages GROUP BY venue_id),
g AS (SELECT venue_id, list(row(gender, ratio) ORDER BY gender) AS gender, coalesce(max(ratio) FILTER (gender = '여성'), 0) AS female,
             coalesce(max(ratio) FILTER (gender = '남성'), 0) AS male
      FROM genders GROUP BY venue_id),
p AS (SELECT venue_id, list(row(coalesce(party_size, 0), n, ratio) ORDER BY n DESC, coalesce(party_size, 0), party_size IS NULL) AS sizes,
             first(coalesce(party_size, 0) ORDER BY n DESC, coalesce(party_size, 0), party_size IS NULL) AS common
      FROM sizes GROUP BY venue_id)
SELECT venue_id, age_group, g.gender, p.sizes AS party_size_distribution, mean::DOUBLE AS avg_party_size,
       top || ' 고객의 방문이 가장 많고, ' ||
       CASE WHEN abs(male::DOUBLE - female::DOUBLE) < 1.0 THEN '남녀 고객이 고르게 방문하고 있어요.'
            WHEN female > male THEN '여성 고객 비율이 높은 편이에요.' ELSE '남성 고객 비율이 높은 편이에요.' END ||
       ' 가장 많은 예약은 ' || common || '인 방문이에요.' AS insight
FROM totals JOIN a USING (venue_id) JOIN g USING (venue_id) JOIN p USING (venue_id)

-- Demand score per venue, weekday and slot time (rounding as in the demand reports), and the cosine
-- of every two venues' scores.
WITH s AS (
  SELECT venue_id, isodow(reservation_date) - 1 AS dow, reservation_time,
         CASE WHEN max_capacity > 0 THEN
           sign(100 * (max_capacity::HUGEINT - remaining_capacity) ) *
           ((2 * abs(100 * (max_capacity::HUGEINT - remaining_capacity) * 1000000000000) + max_capacity) // (2 * max_capacity::HUGEINT))
         END AS occ_e12,
         CASE WHEN upper(status) = 'SOLD_OUT' THEN 1 ELSE 0 END AS sold,
         CASE WHEN upper(status) = 'SOLD_OUT' AND created_at IS NOT NULL AND updated_at IS NOT NULL
              THEN greatest(0, 540 - date_sub('minute', created_at, updated_at)) ELSE 0 END AS units
  FROM reservation_slots WHERE reservation_date IS NOT NULL AND reservation_time IS NOT NULL
), g AS (
  SELECT venue_id, dow, reservation_time, sum(occ_e12) AS occ_sum, count(occ_e12) AS occ_n,
         sum(sold)::HUGEINT AS sold_n, count(*)::HUGEINT AS n, sum(units)::HUGEINT AS units
  FROM s GROUP BY venue_id, dow, reservation_time
), m AS (
  SELECT venue_id, dow, reservation_time, n,
         CASE WHEN occ_n = 0 THEN 0.0 ELSE
           (sign(occ_sum) * ((2 * ((2 * abs(occ_sum) + occ_n * 1000) // (2 * occ_n * 1000)) + 100000000) // 200000000))::DOUBLE / 10 END AS avg_occupancy,
         ((2000 * sold_n + n) // (2 * n))::DOUBLE / 10 AS sold_out_rate,
         ((2000 * units + 540 * n) // (2 * 540 * n))::DOUBLE / 10 AS speed
  FROM g
), p AS (
  SELECT venue_id, dow, reservation_time,
         printf('%.1f', (greatest(0.0, avg_occupancy) * 0.5::DOUBLE + greatest(0.0, sold_out_rate) * 0.3::DOUBLE
                         + greatest(0.0, speed) * 0.2::DOUBLE) / 10.0::DOUBLE)::DOUBLE AS score
  FROM m
), l AS (SELECT venue_id, sqrt(sum(round(score * 10) ^ 2)) AS length FROM p GROUP BY venue_id
), c AS (
  SELECT a.venue_id, b.venue_id AS comparable_venue_id,
         round(sum(round(a.score * 10) * round(b.score * 10)) / (any_value(la.length) * any_value(lb.length)), 6) AS similarity
  FROM p AS a JOIN p AS b USING (dow, reservation_time) JOIN l AS la ON la.venue_id = a.venue_id JOIN l AS lb ON lb.venue_id = b.venue_id
  WHERE a.venue_id <> b.venue_id AND la.length > 0 AND lb.length > 0
  GROUP BY a.venue_id, b.venue_id
)
SELECT venue_id, comparable_venue_id,
       row_number() OVER (PARTITION BY venue_id ORDER BY similarity DESC, comparable_venue_id)::INT AS rank, similarity
FROM c WHERE similarity > 0

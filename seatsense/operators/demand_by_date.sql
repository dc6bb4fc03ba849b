-- Demand per slot date, NULL date included. Rounding half away from zero is done in integer
-- tenths: occupancy per slot in units of 1e-12, its mean snapped to 1e-9 first; rates and speed
-- as exact ratios.
WITH s AS (
  SELECT reservation_date,
         CASE WHEN max_capacity > 0 THEN
           sign(100 * (max_capacity::HUGEINT - remaining_capacity) ) *
           ((2 * abs(100 * (max_capacity::HUGEINT - remaining_capacity) * 1000000000000) + max_capacity) // (2 * max_capacity::HUGEINT))
         END AS occ_e12,
         CASE WHEN upper(status) = 'SOLD_OUT' THEN 1 ELSE 0 END AS sold,
         CASE WHEN upper(status) = 'SOLD_OUT' AND created_at IS NOT NULL AND updated_at IS NOT NULL
              THEN greatest(0, 540 - date_sub('minute', created_at, updated_at)) ELSE 0 END AS units
  FROM reservation_slots
), g AS (
  SELECT reservation_date, sum(occ_e12) AS occ_sum, count(occ_e12) AS occ_n,
         sum(sold)::HUGEINT AS sold_n, count(*)::HUGEINT AS n, sum(units)::HUGEINT AS units
  FROM s GROUP BY reservation_date
), m AS (
  SELECT reservation_date, n,
         CASE WHEN occ_n = 0 THEN 0.0 ELSE
           (sign(occ_sum) * ((2 * ((2 * abs(occ_sum) + occ_n * 1000) // (2 * occ_n * 1000)) + 100000000) // 200000000))::DOUBLE / 10 END AS avg_occupancy,
         ((2000 * sold_n + n) // (2 * n))::DOUBLE / 10 AS sold_out_rate,
         ((2000 * units + 540 * n) // (2 * 540 * n))::DOUBLE / 10 AS speed
  FROM g
)
SELECT reservation_date, n::BIGINT AS slots,
       avg_occupancy, sold_out_rate,
       printf('%.1f', (greatest(0.0, avg_occupancy) * 0.5::DOUBLE + greatest(0.0, sold_out_rate) * 0.3::DOUBLE
                       + greatest(0.0, speed) * 0.2::DOUBLE) / 10.0::DOUBLE)::DOUBLE AS preference_score
FROM m
ORDER BY reservation_date NULLS FIRST

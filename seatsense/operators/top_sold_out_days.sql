-- The 20 slot dates with the most sold-out slots.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sold_out_slots DESC, reservation_date)::INTEGER AS rank,
         reservation_date, sold_out_slots, slots
  FROM (SELECT reservation_date,
               sum(CASE WHEN upper(status) = 'SOLD_OUT' THEN 1 ELSE 0 END)::BIGINT AS sold_out_slots,
               count(*)::BIGINT AS slots
        FROM reservation_slots WHERE reservation_date IS NOT NULL GROUP BY reservation_date))
WHERE rank <= 20
ORDER BY rank

-- First moment each slot was reported sold out, and how many distinct updates reported it.
SELECT slot_id, min(changed_at) AS first_sold_out_at, count(*)::BIGINT AS reports
FROM (SELECT DISTINCT * FROM slot_updates) u
WHERE upper(status) = 'SOLD_OUT'
GROUP BY slot_id ORDER BY slot_id

-- Hourly changes per operation, dropping a change more than 7 days older than the latest change
-- received strictly before it (arrival order: ingested_at, then change_id; copies count once).
WITH c AS (SELECT DISTINCT * FROM reservation_changes),
     o AS (SELECT *, max(changed_at) OVER (ORDER BY ingested_at, change_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM c)
SELECT date_trunc('hour', changed_at) AS window_start, op, count(*)::BIGINT AS changes
FROM o WHERE seen IS NULL OR changed_at >= seen - INTERVAL 7 DAY
GROUP BY 1, 2 ORDER BY 1, 2

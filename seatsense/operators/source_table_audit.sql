-- Completeness of every column of the source tables, and references without a target.
WITH v AS (
  SELECT 'reservation_slots' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM reservation_slots) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'reservations' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM reservations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'users' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'reservation_changes' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM reservation_changes) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'slot_updates' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM slot_updates) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
targets AS (
  SELECT 'reservations' AS table_name, 'user_id' AS column_name, user_id::VARCHAR AS value FROM users
  UNION SELECT 'reservations', 'slot_id', slot_id::VARCHAR FROM reservation_slots
  UNION SELECT 'slot_updates', 'slot_id', slot_id::VARCHAR FROM reservation_slots
  UNION SELECT 'reservation_changes', 'reservation_id', reservation_id::VARCHAR FROM reservations
)
SELECT v.table_name, v.column_name, count(*) AS row_count, count(*) - count(v.value) AS nulls,
       count(*) FILTER (regexp_full_match(v.value, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) AS blanks, count(DISTINCT v.value) AS distinct_values,
       CASE WHEN v.table_name || '.' || v.column_name IN ('reservations.user_id', 'reservations.slot_id', 'slot_updates.slot_id', 'reservation_changes.reservation_id')
            THEN count(*) FILTER (v.value IS NOT NULL AND t.value IS NULL) END AS unmatched
FROM v LEFT JOIN targets t ON v.table_name = t.table_name AND v.column_name = t.column_name AND v.value = t.value
GROUP BY v.table_name, v.column_name

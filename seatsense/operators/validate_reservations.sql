-- Every booking row with the first reason it cannot be used by the reports.
SELECT reservation_id, reason IS NULL AS valid, reason FROM (
  SELECT reservation_id,
    CASE WHEN status IS NULL THEN 'no_status'
         WHEN reservation_date IS NULL THEN 'no_date'
         WHEN party_size IS NULL THEN 'no_party_size'
         WHEN party_size < 1 THEN 'bad_party_size'
         WHEN upper(regexp_replace(status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
              NOT IN ('SUCCESS', 'CANCELLED', 'CANCELED', 'NO_SHOW', 'PENDING', 'REFUNDED') THEN 'unknown_status'
    END AS reason
  FROM reservations)

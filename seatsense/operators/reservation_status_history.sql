-- Validity intervals of each booking's status and size from the change log.
WITH c AS (SELECT DISTINCT * FROM reservation_changes),
     o AS (SELECT *, lead(changed_at) OVER (PARTITION BY reservation_id ORDER BY changed_at, change_id) AS valid_to FROM c)
SELECT change_id, reservation_id, status, party_size, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM o WHERE upper(op) <> 'DELETE' ORDER BY change_id

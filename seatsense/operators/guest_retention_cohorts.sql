-- Each cohort's guests joined to all their visits.
WITH v AS (
  SELECT user_id, reservation_date FROM reservations
  WHERE upper(status) = 'SUCCESS' AND user_id <> 1 AND reservation_date IS NOT NULL
), f AS (SELECT user_id, min(reservation_date) AS first FROM v GROUP BY user_id
), c AS (SELECT strftime(first, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', first, reservation_date)::INT AS months_since,
       count(DISTINCT user_id) AS guests, any_value(cohort_size) AS cohort_size,
       ((2000 * count(DISTINCT user_id) + any_value(cohort_size)) // (2 * any_value(cohort_size)))::DOUBLE / 10 AS ratio
FROM v JOIN f USING (user_id) JOIN c ON cohort_month = strftime(first, '%Y-%m')
GROUP BY 1, 2

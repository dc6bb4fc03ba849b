-- Running visitor total by month and change against the previous month present.
WITH m AS (SELECT strftime(reservation_date, '%Y-%m') AS month, coalesce(sum(party_size), 0)::BIGINT AS total_visitors
           FROM reservations WHERE upper(status) = 'SUCCESS' AND reservation_date IS NOT NULL GROUP BY 1)
SELECT month, total_visitors,
       sum(total_visitors) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative,
       (total_visitors - lag(total_visitors) OVER (ORDER BY month))::BIGINT AS change
FROM m ORDER BY month

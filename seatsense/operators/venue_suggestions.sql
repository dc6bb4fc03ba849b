-- Five venues new to each guest, by the largest share of one of their own venues' guests who visited them too.
WITH v AS (SELECT DISTINCT user_id, venue_id FROM reservations r JOIN reservation_slots s ON r.slot_id = s.slot_id
           WHERE upper(r.status) = 'SUCCESS' AND user_id <> 1),
guests AS (SELECT venue_id, count(*) AS n FROM v GROUP BY venue_id),
shares AS (SELECT a.venue_id AS because, b.venue_id AS other, count(*) AS common, any_value(n) AS n
           FROM v a JOIN v b ON a.user_id = b.user_id AND a.venue_id <> b.venue_id JOIN guests g ON g.venue_id = a.venue_id
           GROUP BY a.venue_id, b.venue_id),
best AS (SELECT user_id, other, because, common, n FROM v JOIN shares ON because = venue_id
         WHERE (user_id, other) NOT IN (SELECT (user_id, venue_id) FROM v)
         QUALIFY row_number() OVER (PARTITION BY user_id, other ORDER BY common / n DESC, because) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY common / n DESC, other) AS rank, other AS venue_id,
       because AS because_venue_id, (common * 2000 + n) // (2 * n) / 10.0 AS score
FROM best QUALIFY rank <= 5

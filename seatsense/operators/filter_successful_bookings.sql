-- Successful bookings, every delivered row.
SELECT * FROM reservations WHERE upper(status) = 'SUCCESS'

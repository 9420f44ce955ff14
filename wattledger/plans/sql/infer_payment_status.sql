-- uses: payment_statuses
SELECT * FROM payment_statuses

SELECT customer_id, n AS total_payments FROM pay_c

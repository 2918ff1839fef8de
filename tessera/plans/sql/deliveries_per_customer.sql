SELECT customer_id, n AS total_deliveries FROM del_c

SELECT * FROM customer_agg

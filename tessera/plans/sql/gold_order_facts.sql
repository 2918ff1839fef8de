, c AS (SELECT *, CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' ELSE '56+' END AS age_group FROM silver_customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
p AS (SELECT * FROM silver_products QUALIFY count(*) OVER (PARTITION BY product_id) = 1)
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.total_amount, o.order_status, c.age_group, c.city, c.signup_date,
  p.name AS product_name, p.category, p.brand, p.price, p.rating,
  (SELECT count(*) FROM silver_payments y WHERE y.order_id = o.order_id) AS payments,
  (SELECT max(paymnt_date) FROM silver_payments y WHERE y.order_id = o.order_id) AS last_paymnt_date,
  (SELECT count(*) FROM silver_delivery d WHERE d.order_id = o.order_id) AS deliveries,
  (SELECT count(*) FROM silver_delivery d WHERE d.order_id = o.order_id AND delivery_status = 'Delivered') AS delivered,
  (SELECT max(deliver_date) FROM silver_delivery d WHERE d.order_id = o.order_id) AS last_deliver_date
FROM silver_orders o LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN p ON p.product_id = o.product_id

SELECT c.city, count(*) AS customers, avg(customer_satisfaction_score) AS avg_customer_score,
  COALESCE(sum(o.n), 0) AS orders, CAST(COALESCE(sum(o.amt), 0) AS DECIMAL(38,2)) AS revenue
FROM silver_customers c LEFT JOIN ord_c o ON c.customer_id = o.customer_id GROUP BY c.city

SELECT CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' ELSE '56+' END AS age_group, count(*) AS customers, count(*) FILTER (WHERE o.n >= 1) AS active_customers,
  count(*) FILTER (WHERE o.n >= 2) AS repeat_customers, avg(customer_satisfaction_score) AS avg_customer_score
FROM silver_customers c LEFT JOIN ord_c o ON c.customer_id = o.customer_id GROUP BY 1

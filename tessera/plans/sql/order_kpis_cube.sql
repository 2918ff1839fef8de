, e AS (SELECT o.customer_id, o.total_amount, year(o.order_date) AS year, p.brand,
    (CASE WHEN c.age IS NULL THEN 'Unknown' WHEN c.age < 18 THEN 'under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' ELSE '56+' END) AS age_group, c.city
  FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
  LEFT JOIN silver_products p ON o.product_id = p.product_id)
SELECT age_group, city, year, brand,
  grouping(age_group) = 1 AS all_age_group, grouping(city) = 1 AS all_city, grouping(year) = 1 AS all_year,
  grouping(brand) = 1 AS all_brand, count(*) AS orders, count(DISTINCT customer_id) AS active_customers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_amount
FROM e GROUP BY CUBE (age_group, city, year, brand)

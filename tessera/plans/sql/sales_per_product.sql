SELECT s.product_id, s.n AS total_sold, CAST(s.amt AS DECIMAL(28,2)) AS total_revenue,
  s.product_id IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL) AS in_catalog
FROM sales s

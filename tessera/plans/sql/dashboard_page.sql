, top AS (SELECT brand FROM silver_products WHERE brand IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, brand LIMIT 1),
p AS (SELECT * FROM silver_products WHERE brand = (SELECT brand FROM top)),
c AS (SELECT * FROM silver_customers WHERE age BETWEEN 26 AND 35),
o_any AS (SELECT * FROM silver_orders WHERE customer_id IN (SELECT customer_id FROM c) AND product_id IN (SELECT product_id FROM p)),
o AS (SELECT * FROM o_any WHERE year(order_date) = 2024),
d AS (SELECT * FROM silver_delivery WHERE order_id IN (SELECT order_id FROM o_any) AND year(deliver_date) = 2024 AND delivery_status = 'Delivered'),
s AS (SELECT p.*, (SELECT count(*) FROM o WHERE o.product_id = p.product_id) AS sold,
  COALESCE((SELECT sum(total_amount) FROM o WHERE o.product_id = p.product_id), 0) AS revenue FROM p),
signups AS (SELECT date_trunc('month', signup_date)::DATE AS m, count(*) AS n FROM c
  WHERE year(signup_date) = 2024 AND customer_id IN (SELECT customer_id FROM o) GROUP BY 1),
buyers AS (SELECT c.*, (SELECT count(*) FROM o WHERE o.customer_id = c.customer_id) AS n FROM c),
segments AS (SELECT segment, (SELECT count(*) FROM buyers WHERE n BETWEEN low AND high) AS n
  FROM (VALUES ('Inactive', 0, 0), ('Active', 1, 1), ('Repeat', 2, 1000000000)) v(segment, low, high)),
months AS (SELECT m, sum(o) AS o, sum(d) AS d FROM (SELECT date_trunc('month', order_date)::DATE AS m, 1 AS o, 0 AS d FROM o
  UNION ALL SELECT date_trunc('month', deliver_date)::DATE, 0, 1 FROM d) GROUP BY 1),
by_name AS (SELECT category, name, count(*) AS products, sum(sold) AS sold, sum(revenue) AS revenue FROM s GROUP BY ALL),
by_category AS (SELECT category, count(*) AS products, count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS mean, sum(rating) / (SELECT sum(rating) FROM p) AS share FROM p GROUP BY 1),
by_brand AS (SELECT brand, count(*) AS products, sum(revenue) AS revenue, sum(price) AS price, avg(CAST(price AS DOUBLE)) AS mean FROM s GROUP BY 1),
page AS (
SELECT 'new_customers_by_month' AS chart, CAST(m AS VARCHAR) AS label, NULL AS sublabel, 'new_customers' AS measure, CAST(n AS DOUBLE) AS value FROM signups
UNION ALL SELECT 'order_frequency_segments', segment, NULL, 'customers', n FROM segments
UNION ALL SELECT 'order_frequency_segments', segment, NULL, 'share', n / CAST((SELECT nullif(count(*), 0) FROM c) AS DOUBLE) FROM segments
UNION ALL SELECT 'orders_vs_deliveries_by_month', CAST(m AS VARCHAR), NULL, 'orders', o FROM months
UNION ALL SELECT 'orders_vs_deliveries_by_month', CAST(m AS VARCHAR), NULL, 'delivered', d FROM months
UNION ALL SELECT 'revenue_by_category_product', category, name, 'products', products FROM by_name
UNION ALL SELECT 'revenue_by_category_product', category, name, 'total_sold', sold FROM by_name
UNION ALL SELECT 'revenue_by_category_product', category, name, 'revenue', revenue FROM by_name
UNION ALL SELECT 'rating_by_category', category, NULL, 'products', products FROM by_category
UNION ALL SELECT 'rating_by_category', category, NULL, 'rated', rated FROM by_category
UNION ALL SELECT 'rating_by_category', category, NULL, 'avg_rating', mean FROM by_category
UNION ALL SELECT 'rating_by_category', category, NULL, 'rating_share', share FROM by_category
UNION ALL SELECT 'net_revenue_by_brand', brand, NULL, 'products', products FROM by_brand
UNION ALL SELECT 'net_revenue_by_brand', brand, NULL, 'total_revenue', revenue FROM by_brand
UNION ALL SELECT 'net_revenue_by_brand', brand, NULL, 'total_price', price FROM by_brand
UNION ALL SELECT 'net_revenue_by_brand', brand, NULL, 'avg_price', mean FROM by_brand)
SELECT * FROM page

SELECT brand, count(*) AS products, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(price) AS DECIMAL(38,2)) AS total_price, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM product_agg GROUP BY brand

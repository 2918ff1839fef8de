SELECT category, name, count(*) AS products, sum(total_sold) AS total_sold, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM product_agg GROUP BY category, name

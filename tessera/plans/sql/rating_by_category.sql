SELECT category, count(*) AS products, count(rating) AS rated, CAST(sum(rating) AS DOUBLE) / NULLIF(count(rating), 0) AS avg_rating,
  CAST(sum(rating) AS DOUBLE) / (SELECT CAST(sum(rating) AS DOUBLE) FROM silver_products) AS rating_share
FROM silver_products GROUP BY category

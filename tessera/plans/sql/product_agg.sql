SELECT * FROM product_agg

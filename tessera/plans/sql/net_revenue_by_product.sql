SELECT product_id, name, brand, price, total_sold, total_revenue FROM product_agg

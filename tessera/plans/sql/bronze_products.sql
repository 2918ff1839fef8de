SELECT * FROM bronze_products

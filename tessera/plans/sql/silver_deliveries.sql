SELECT * FROM silver_delivery

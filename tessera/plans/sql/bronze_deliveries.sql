SELECT * FROM bronze_delivery

SELECT * FROM bronze_payments

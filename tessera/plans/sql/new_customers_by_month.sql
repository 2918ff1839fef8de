SELECT date_trunc('month', signup_date)::DATE AS month, count(*) AS new_customers FROM silver_customers WHERE signup_date IS NOT NULL GROUP BY 1

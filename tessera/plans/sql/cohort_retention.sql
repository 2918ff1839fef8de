, m AS (SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month FROM silver_customers GROUP BY 1 HAVING min(signup_date) IS NOT NULL),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(0, 400)) AS INTEGER) AS month_number),
grid AS (SELECT * FROM cohorts, months WHERE cohort_month + to_months(month_number) <= (SELECT max(order_date) FROM silver_orders))
SELECT g.cohort_month, g.month_number, g.cohort_size, count(DISTINCT o.customer_id) AS active_customers, count(o.customer_id) AS orders,
  CAST(COALESCE(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT o.customer_id) / g.cohort_size::DOUBLE AS retention
FROM grid g LEFT JOIN (SELECT m.cohort_month, x.* FROM silver_orders x JOIN m USING (customer_id)) o
  ON o.cohort_month = g.cohort_month AND date_trunc('month', o.order_date) = g.cohort_month + to_months(g.month_number)
GROUP BY g.cohort_month, g.month_number, g.cohort_size

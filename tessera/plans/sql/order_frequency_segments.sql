, seg AS (SELECT CASE WHEN COALESCE(o.n, 0) = 0 THEN 'Inactive' WHEN o.n = 1 THEN 'Active' ELSE 'Repeat' END AS segment
  FROM silver_customers c LEFT JOIN ord_c o ON c.customer_id = o.customer_id),
names AS (SELECT * FROM (VALUES ('Inactive'), ('Active'), ('Repeat')) v(segment))
SELECT n.segment, count(s.segment) AS customers,
  count(s.segment) / NULLIF((SELECT count(*) FROM silver_customers), 0)::DOUBLE AS share
FROM names n LEFT JOIN seg s ON s.segment = n.segment GROUP BY n.segment

SELECT 'customers' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> '(removed without audit)') AS rows_rejected,
  count(*) FILTER (WHERE reason = '(removed without audit)') AS rows_dropped FROM tag_customers
UNION ALL SELECT 'products' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> '(removed without audit)') AS rows_rejected,
  count(*) FILTER (WHERE reason = '(removed without audit)') AS rows_dropped FROM tag_products
UNION ALL SELECT 'orders' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> '(removed without audit)') AS rows_rejected,
  count(*) FILTER (WHERE reason = '(removed without audit)') AS rows_dropped FROM tag_orders
UNION ALL SELECT 'payments' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> '(removed without audit)') AS rows_rejected,
  count(*) FILTER (WHERE reason = '(removed without audit)') AS rows_dropped FROM tag_payments
UNION ALL SELECT 'delivery' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> '(removed without audit)') AS rows_rejected,
  count(*) FILTER (WHERE reason = '(removed without audit)') AS rows_dropped FROM tag_delivery

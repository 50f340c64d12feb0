WITH orders AS (
  SELECT sls_ord_num, min(sls_order_dt) AS placed, max(sls_ship_dt) AS shipped
  FROM clean_crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
), known AS (
  SELECT placed, CASE WHEN shipped >= placed THEN shipped END AS shipped FROM orders WHERE placed IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(placed), greatest(max(placed), max(shipped)), INTERVAL 1 DAY)) AS DATE) AS day FROM known
)
SELECT day,
       count(*) FILTER (placed = day) AS orders_placed,
       count(*) FILTER (shipped = day) AS orders_shipped,
       count(*) FILTER (placed <= day AND (shipped IS NULL OR shipped > day)) AS open_orders
FROM days, known GROUP BY day

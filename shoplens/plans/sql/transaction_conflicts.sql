WITH good AS (
    SELECT * FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
      AND event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
), copies AS (
    SELECT r, COUNT(*) AS n FROM (SELECT good AS r FROM good) GROUP BY r
)
SELECT r.ecommerce.transaction_id AS transaction_id,
       CAST(SUM(n) AS BIGINT) AS purchase_rows,
       COUNT(*) AS distinct_rows,
       COUNT(DISTINCT r.event_date) AS days,
       COUNT(DISTINCT r.user_pseudo_id) AS visitors,
       CAST(COALESCE(SUM(CAST(r.ecommerce.purchase_revenue AS DECIMAL(28,6)) * n), 0) AS DOUBLE) AS revenue_total
FROM copies
GROUP BY 1
HAVING SUM(n) > 1

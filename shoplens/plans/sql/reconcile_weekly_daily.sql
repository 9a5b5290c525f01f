WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
daily_base AS (
    SELECT parsed_event_date AS Report_Date,
           CAST(COALESCE(SUM(CAST(ecommerce.purchase_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS Gross_Revenue,
           CAST(COALESCE(SUM(CAST(ecommerce.refund_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS Refund_Amount,
           COUNT(DISTINCT ecommerce.transaction_id) AS Total_Orders,
           COUNT(DISTINCT user_pseudo_id) AS Unique_Customers,
           COUNT(*) FILTER (WHERE event_name = 'session_start') AS Total_Sessions_Started
    FROM loaded GROUP BY 1
),
weekly AS (
    SELECT CAST(date_trunc('week', parsed_event_date) AS DATE) AS report_week,
           CAST(COALESCE(SUM(CAST(ecommerce.purchase_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS gross_revenue,
           CAST(COALESCE(SUM(CAST(ecommerce.refund_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS refund_amount,
           COUNT(DISTINCT ecommerce.transaction_id) AS total_orders,
           COUNT(DISTINCT user_pseudo_id) AS unique_customers,
           COUNT(*) FILTER (WHERE event_name = 'session_start') AS total_sessions_started
    FROM loaded GROUP BY 1
),
days AS (
    SELECT CAST(date_trunc('week', Report_Date) AS DATE) AS report_week,
           COUNT(*) AS days,
           CAST(SUM(CAST(Gross_Revenue AS DECIMAL(28,6))) AS DOUBLE) AS gross_daily_sum,
           CAST(SUM(CAST(Refund_Amount AS DECIMAL(28,6))) AS DOUBLE) AS refund_daily_sum,
           CAST(SUM(Total_Sessions_Started) AS BIGINT) AS sessions_daily_sum,
           MAX(Total_Orders) AS orders_daily_max,
           CAST(SUM(Total_Orders) AS BIGINT) AS orders_daily_sum,
           MAX(Unique_Customers) AS customers_daily_max,
           CAST(SUM(Unique_Customers) AS BIGINT) AS customers_daily_sum
    FROM daily_base GROUP BY 1
)
SELECT w.report_week,
       COALESCE(d.days, 0) AS days,
       d.gross_daily_sum,
       w.gross_revenue - d.gross_daily_sum AS gross_diff,
       d.refund_daily_sum,
       w.refund_amount - d.refund_daily_sum AS refund_diff,
       d.sessions_daily_sum,
       w.total_sessions_started - d.sessions_daily_sum AS sessions_diff,
       d.orders_daily_max, d.orders_daily_sum,
       d.customers_daily_max, d.customers_daily_sum,
       COALESCE(w.total_orders BETWEEN d.orders_daily_max AND d.orders_daily_sum
                AND w.unique_customers BETWEEN d.customers_daily_max AND d.customers_daily_sum, false) AS within_bounds
FROM weekly w LEFT JOIN days d USING (report_week)

WITH loaded AS (
    SELECT row_number() OVER () AS n, user_pseudo_id AS visitor, event_timestamp AS at_us, event_name,
           strptime(event_date, '%Y%m%d')::DATE AS report_date, ecommerce.purchase_revenue AS revenue,
           NULLIF(regexp_extract(
               list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
               '[?&]utm_campaign=([^&#]*)', 1), '') AS campaign
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix
), touches AS (
    SELECT visitor, at_us, MIN(campaign) AS campaign FROM loaded
    WHERE campaign IS NOT NULL AND visitor IS NOT NULL GROUP BY visitor, at_us
), credited AS (
    SELECT p.n, p.report_date, any_value(p.revenue) AS revenue, arg_max(t.campaign, t.at_us) AS campaign
    FROM loaded p LEFT JOIN touches t
      ON t.visitor = p.visitor AND t.at_us BETWEEN p.at_us - 2592000000000 AND p.at_us
    WHERE p.event_name = 'purchase' GROUP BY p.n, p.report_date
)
SELECT report_date, campaign, COUNT(*) AS purchases, COALESCE(SUM(revenue), 0) AS revenue
FROM credited GROUP BY report_date, campaign

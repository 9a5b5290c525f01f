"""Names shared across the library: event names, columns and report layouts."""

from __future__ import annotations

# Event names the reports look for; compared exactly and case-sensitively.
SESSION_START = "session_start"
FIRST_VISIT = "first_visit"
PURCHASE = "purchase"
REFUND = "refund"
PAGE_VIEW = "page_view"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"

# Placeholder the collector writes for a missing product name or transaction id.
NOT_SET = "(not set)"

# Source column naming the shard a row was delivered in.
SHARD_COLUMN = "table_suffix"
INTRADAY_PREFIX = "intraday_"

# Columns the load adds to each event.
PARTITION_COLUMN = "parsed_event_date"
INGESTION_COLUMN = "ingestion_timestamp"

# Quarantine reasons, in the order they are tested.
NULL_DATE = "null_date"
BAD_DATE = "bad_date"
OTHER_DAY = "other_day"

# The business measures of a period report, in output order: snake-case
# names (weekly, monthly and breakdown reports) and the daily report's names.
MEASURES = (
    "gross_revenue",
    "refund_amount",
    "net_revenue",
    "total_orders",
    "average_order_value",
    "unique_customers",
    "new_customers",
    "returning_customers",
    "total_sessions_started",
    "conversion_rate",
)
DAILY_REPORT_NAMES = {
    "period": "Report_Date",
    "gross_revenue": "Gross_Revenue",
    "refund_amount": "Refund_Amount",
    "net_revenue": "Net_Revenue",
    "total_orders": "Total_Orders",
    "average_order_value": "Average_Order_Value_AOV",
    "unique_customers": "Unique_Customers",
    "new_customers": "New_Customers",
    "returning_customers": "Returning_Customers",
    "total_sessions_started": "Total_Sessions_Started",
    "conversion_rate": "Conversion_Rate",
}

# The product report's columns.
PRODUCT_REPORT_COLUMNS = ("Product_Name", "Total_Revenue", "Total_Quantity_Sold")

# Default span of the scheduled load.
DEFAULT_RANGE = ("20201101", "20210131")

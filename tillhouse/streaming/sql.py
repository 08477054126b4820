"""Reference SQL (DuckDB) for tests: the expected output of each stream after all input is processed."""

from tillhouse.functions.sql import total
from tillhouse.operators.sql import USABLE_ITEM_CONDITION, latest_per_key, statement

MICRO_BATCH_LOAD = statement("FROM facts")

STREAM_DIMENSION_UPSERT = statement(latest_per_key("clean_customers", "customer_id"))

STREAM_VALIDATION = statement("""
    SELECT batch_no, coalesce(quarantine_reason, 'valid') AS outcome, count(*) AS record_count
    FROM judged_items GROUP BY ALL""")

STREAM_ORDERS_AND_ITEMS = statement(f"""
    SELECT coalesce(o.order_id, raw_order_id) AS order_id,
        CASE WHEN order_status IS NULL THEN 'awaiting_order'
            WHEN count(price) = 0 THEN 'awaiting_items' ELSE 'complete' END AS state,
        order_status, count(price) AS item_count, {total("price")} AS price_total
    FROM last_orders o
    FULL JOIN ({latest_per_key(f"(FROM clean_items WHERE {USABLE_ITEM_CONDITION})", "raw_order_id, order_item_id")})
        ON raw_order_id = o.order_id
    GROUP BY 1, order_status""")

STREAM_REVENUE_BY_MONTH = statement(
    f"""
    SELECT year, month, {total("price")} AS monthly_revenue, count(DISTINCT order_id) AS delivered_orders
    FROM facts JOIN dim_date USING (date_key) WHERE order_status = 'delivered' GROUP BY ALL"""
)

STREAM_ORDERS_PER_DAY = statement("""
    SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS order_count,
        min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
    FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL""")

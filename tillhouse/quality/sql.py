"""Reference SQL (DuckDB) implementations used to test the data quality reports."""

from tillhouse.functions.sql import integer, money, seconds_between, time, total, trim
from tillhouse.operators.sql import (
    ORDER_BY_LATEST,
    LOADED_SOURCES,
    USABLE_ITEM_CONDITION,
    union_all_sql,
    statement,
)
from tillhouse.sources.catalog import (
    KEYED_SOURCES,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_NUMERIC_COLUMNS,
)

_CALENDAR_COLUMNS = (
    "date",
    "year",
    "month",
    "day",
    "quarter",
    "day_of_week",
    "day_name",
    "is_weekend",
)
_FACT_COLUMNS = ("order_id", "order_item_id", "price", "freight_value")
_CUSTOMER_COLUMNS = (
    "customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"
)

CHECK_TABLE_CONSTRAINTS = statement(
    union_all_sql(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{constraint_type}' AS constraint_type,
                count(*) AS rows_checked,
                count(*) - count({"" if constraint_type == "not_null" else "DISTINCT"} {column}) AS violations
            FROM {relation}"""
        for table, relation, constraint_type, columns in (
            ("dim_customer", "clean_customers", "primary_key", ["customer_id"]),
            ("dim_customer", "clean_customers", "not_null", ["customer_unique_id"]),
            ("dim_product", "clean_products", "primary_key", ["product_id"]),
            ("dim_seller", "clean_sellers", "primary_key", ["seller_id"]),
            ("dim_date", "dim_date", "primary_key", ["date_key"]),
            ("dim_date", "dim_date", "unique", ["date"]),
            ("dim_date", "dim_date", "not_null", _CALENDAR_COLUMNS),
            ("fact_orders", "offered_facts", "primary_key", ["fact_key"]),
            ("fact_orders", "offered_facts", "not_null", _FACT_COLUMNS),
        )
        for column in columns
    ),
    {"offered_facts": """
            SELECT *, order_id || '_' || order_item_id AS fact_key FROM clean_items
            WHERE raw_order_id IN (SELECT order_id FROM clean_orders)"""},
)

CHECK_FOREIGN_KEYS = statement(
    union_all_sql(
        f"""SELECT '{name}_id' AS foreign_key, {name}_id AS key_value, count(*) AS fact_rows,
                {total("price")} AS price_total,
                if({name}_id IN (SELECT {trim(f"{name}_id")} FROM judged_{name}s
                    WHERE quarantine_reason IS NOT NULL), 'quarantined', 'absent') AS cause
            FROM facts ANTI JOIN dim_{name} USING ({name}_id) GROUP BY {name}_id"""
        for name in ("customer", "product", "seller")
    )
)

VALIDATION_COUNTS = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, batch_no, count(*) AS total_records,
                count(*) - count(reason) AS valid_records, count(reason) AS invalid_records,
                count(reason) / count(*) AS invalid_share,
                any_value(reason ORDER BY alike DESC, reason) AS top_reason
            FROM (SELECT batch_no, quarantine_reason AS reason,
                    count(*) OVER (PARTITION BY batch_no, quarantine_reason) AS alike
                FROM judged_{name})
            GROUP BY batch_no""" for name in (*LOADED_SOURCES, "payments")
    )
)

REPEATED_KEYS = statement(
    union_all_sql(
        f"""SELECT '{source.name}' AS source_table, {source.key} AS key_value, count(*) AS row_count,
                count(DISTINCT ({", ".join(source.columns)})) AS version_count,
                first(row_id {ORDER_BY_LATEST}) AS winner_row_id,
                min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
            FROM clean_{source.name} GROUP BY {source.key} HAVING count(*) > 1"""
        for source in KEYED_SOURCES
    )
)

OPEN_QUARANTINE = statement(
    union_all_sql(
        f"""SELECT '{source.name}' AS source_table, bad.row_id, key_value, quarantine_reason,
                CASE WHEN key_value IS NULL THEN 'no_key'
                    WHEN count(good.row_id) = 0 THEN 'open'
                    WHEN bool_or((good.batch_no, good.row_id) > (bad.batch_no, bad.row_id))
                        THEN 'repaired'
                    ELSE 'stale' END AS state
            FROM (SELECT *, {trim(source.key)} AS key_value FROM judged_{source.name}) bad
            LEFT JOIN clean_{source.name} good ON good.{source.key} = key_value
            WHERE quarantine_reason IS NOT NULL GROUP BY bad.row_id, key_value, quarantine_reason"""
        for source in KEYED_SOURCES
    )
)

COERCION_LOSSES = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, '{column}' AS column_name,
                count(*) - count(text) AS missing_count, count(text) - count(typed) AS lost_count,
                count(typed) AS kept_count,
                any_value(text ORDER BY row_id) FILTER (typed IS NULL) AS first_lost_value
            FROM (SELECT row_id, {column} AS text, {converter(column)} AS typed FROM judged_{name}
                WHERE quarantine_reason IS NULL)"""
        for name, converter, columns in (
            ("customers", integer, ["customer_zip_code_prefix"]),
            ("sellers", integer, ["seller_zip_code_prefix"]),
            ("products", integer, PRODUCT_NUMERIC_COLUMNS),
            ("orders", time, ORDER_TIMESTAMP_COLUMNS),
            ("items", integer, ["order_item_id"]),
            ("items", money, ["price", "freight_value"]),
        )
        for column in columns
    )
)

CUSTOMER_CHANGES = statement(f"""
    SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, {_CUSTOMER_COLUMNS},
        batch_no AS from_batch_no, lead(batch_no) OVER in_order AS to_batch_no
    FROM (FROM clean_customers
        QUALIFY ({_CUSTOMER_COLUMNS}) IS DISTINCT FROM
            lag(({_CUSTOMER_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY batch_no, row_id))
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_no, row_id)""")

WATERMARK_HISTORY = statement(
    """
    SELECT batch_no, mark_before, mark_after,
        count(row_id) FILTER (mark_before IS NULL OR order_purchase_timestamp > mark_before)
            AS taken_rows,
        count(row_id) - taken_rows AS skipped_rows
    FROM marks LEFT JOIN clean_orders USING (batch_no) GROUP BY batch_no, mark_before, mark_after""",
    {
        "marks": """
            SELECT e.batch_no,
                max(order_purchase_timestamp) FILTER (o.batch_no < e.batch_no) AS mark_before,
                max(order_purchase_timestamp) AS mark_after
            FROM (SELECT DISTINCT batch_no FROM raw_orders) e
            LEFT JOIN clean_orders o ON o.batch_no <= e.batch_no GROUP BY e.batch_no"""
    },
)

LATE_ORDERS = statement(f"""
    SELECT row_id, order_id, order_status, batch_no,
        {seconds_between("order_purchase_timestamp", "(FROM first_mark)")} AS seconds_behind,
        order_id IN (SELECT order_id FROM first_orders UNION SELECT order_id FROM second_orders)
            AS order_loaded
    FROM clean_orders ANTI JOIN second_orders USING (row_id) WHERE batch_no > 21""")

MARK_LOOKBACK = statement("""
    SELECT lookback_days, count(*) FILTER (batch_no > 21 AND held_back AND taken) AS recovered_rows,
        count(*) FILTER (batch_no > 21 AND taken IS NOT TRUE) AS missed_rows,
        count(*) FILTER (batch_no <= 21 AND taken) AS reloaded_rows
    FROM (SELECT lookback_days, batch_no, order_purchase_timestamp <= mark AS held_back,
            order_purchase_timestamp > mark - to_days(lookback_days) AS taken
        FROM clean_orders, first_mark, (SELECT unnest([0, 1, 7, 30, 90, 365]) AS lookback_days)
        WHERE mark IS NOT NULL)
    GROUP BY lookback_days""")

ORDER_TIMELINE_FAULTS = statement(
    union_all_sql(
        f"SELECT order_id, row_id, '{fault}' AS fault FROM timelines WHERE {condition}"
        for fault, condition in (
            ("unreadable_purchase_time", "bought IS NULL"),
            ("approved_before_purchase", "approved < bought"),
            ("shipped_before_approval", "shipped < approved"),
            ("arrived_before_shipping", "arrived < shipped"),
            ("arrived_before_purchase", "arrived < bought"),
            ("promised_before_purchase", "promised < bought::DATE"),
            (
                "delivered_without_arrival",
                "order_status = 'delivered' AND arrived IS NULL",
            ),
            (
                "arrived_but_not_delivered",
                "order_status <> 'delivered' AND arrived IS NOT NULL",
            ),
        )
    ),
    {"timelines": """
            SELECT order_id, row_id, order_status, order_purchase_timestamp AS bought,
                order_approved_at AS approved, order_delivered_carrier_date AS shipped,
                order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
            FROM last_orders"""},
)

PRICE_OUTLIERS = statement("""
    SELECT fact_key, product_id, price, median_price, product_sales
    FROM facts JOIN (
        SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
            count(*) AS product_sales
        FROM facts GROUP BY product_id HAVING count(*) >= 5) USING (product_id)
    WHERE price > 5 * median_price OR 5 * price < median_price""")

ITEM_RECONCILIATION = statement(
    """
    SELECT row_id,
        CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM clean_orders)
                THEN 'no_order'
            WHEN quarantine_reason IS NOT NULL THEN 'quarantined'
            WHEN fact_key IS NULL THEN 'set_aside'
            WHEN winner_row_id <> row_id THEN 'superseded'
            ELSE 'loaded' END AS fate,
        fact_key, winner_row_id
    FROM judged_items LEFT JOIN competing USING (row_id)""",
    {
        "competing": f"""
            SELECT row_id, order_id || '_' || order_item_id AS fact_key,
                first(row_id) OVER (PARTITION BY order_id, order_item_id {ORDER_BY_LATEST}) AS winner_row_id
            FROM clean_items WHERE {USABLE_ITEM_CONDITION} AND raw_order_id IN (SELECT order_id FROM clean_orders)"""
    },
)

PAYMENT_RECONCILIATION = statement(f"""
    SELECT order_id, amount_due, amount_paid, coalesce(payments, 0) AS payment_count,
        CASE WHEN amount_due IS NULL THEN 'no_items' WHEN amount_paid IS NULL THEN 'no_payment'
            WHEN amount_paid > amount_due THEN 'overpaid' WHEN amount_paid < amount_due THEN 'underpaid'
            ELSE 'matched' END AS outcome
    FROM (SELECT order_id, {total("price + freight_value")} AS amount_due FROM facts GROUP BY ALL)
    FULL JOIN (
        SELECT order_id, {total("payment_value")} AS amount_paid, count(*) AS payments
        FROM (SELECT DISTINCT * EXCLUDE (batch_no, raw_order_id) FROM clean_payments)
        WHERE payment_value IS NOT NULL GROUP BY ALL) USING (order_id)""")

"""Reference SQL (DuckDB) that computes the expected results of the batch jobs for testing."""

from tillhouse.functions.sql import present, time, total
from tillhouse.operators.sql import (
    CLEANED_CUSTOMER_COLUMNS,
    LOADED_SOURCES,
    USABLE_ITEM_CONDITION,
    union_all_sql,
    statement,
)
from tillhouse.sources.catalog import SOURCES
from tillhouse.sources.sql import FILE_CTES

_COUNTS = """count(*) AS total_records, count(*) - count(quarantine_reason) AS valid_records,
    count(quarantine_reason) AS invalid_records"""
_MONTH = "coalesce(date_key // 100, 0)::INTEGER"
_LAST_WATERMARK = "(SELECT max(order_purchase_timestamp) FROM clean_orders)"
_FIRST_WATERMARK = "(FROM first_mark)"
_FIRST_LOAD_DAY_COUNT = (
    "(SELECT count(DISTINCT order_purchase_timestamp::DATE) FROM first_orders)"
)


def _validation_input_sql(name: str, run_no: int) -> str:
    """Build SQL for the source rows passed to validation in the first, second or third load."""
    source_rows = (
        f"(FROM judged_{name} WHERE batch_no <= 21)"
        if run_no == 1
        else f"judged_{name}"
    )
    if name == "orders":
        return (source_rows, "offered_again", "offered_a_third_time")[run_no - 1]
    if name == "items":
        extracted_orders = f"(FROM clean_orders SEMI JOIN {_validation_input_sql('orders', run_no)} USING (row_id))"
        return f"(FROM {source_rows} SEMI JOIN {extracted_orders} USING (order_id))"
    return source_rows


def _count_sql(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation})"


def _extraction_counts_sql(name: str, run_no: int) -> str:
    source_rows = f"(FROM judged_{name} WHERE batch_no <= 21 OR {run_no} > 1)"
    rows_read = _count_sql(source_rows)
    null_ts_count = "0::BIGINT"
    if name == "items":
        rows_read = f"if(EXISTS (FROM {_validation_input_sql('orders', run_no)} WHERE quarantine_reason IS NULL), {rows_read}, 0)"
    if name == "orders" and run_no > 1:
        null_ts_count = _count_sql(
            f"{source_rows} WHERE {_FIRST_WATERMARK} IS NOT NULL AND ({time('order_purchase_timestamp')}) IS NULL"
        )
    return f"""
        SELECT {run_no} AS run_no, '{name}' AS source_table, *, rows_read - rows_kept AS rows_held_back,
            {null_ts_count} AS held_without_time
        FROM (SELECT {rows_read} AS rows_read, {_count_sql(_validation_input_sql(name, run_no))} AS rows_kept)"""


def _first_load_key_count_sql(entity: str) -> str:
    return f"(SELECT count(DISTINCT {entity}_id) FROM clean_{entity}s WHERE batch_no <= 21)"


FULL_LOAD = statement("FROM facts")

INCREMENTAL_LOAD = statement("FROM facts_of_two_loads")

RUN_AUDIT_COUNTS = statement(
    union_all_sql(
        f"""SELECT {run_no} AS run_no, '{name}' AS source_table, {_COUNTS}
            FROM {_validation_input_sql(name, run_no)}"""
        for run_no in (1, 2, 3)
        for name in LOADED_SOURCES
    ),
    {
        "offered_a_third_time": f"""
            FROM judged_orders
            WHERE {_LAST_WATERMARK} IS NULL OR {time("order_purchase_timestamp")} > {_LAST_WATERMARK}"""
    },
)

EXTRACTION_COUNTS = statement(
    union_all_sql(
        _extraction_counts_sql(name, run_no)
        for run_no in (1, 2)
        for name in LOADED_SOURCES
    )
)

QUARANTINE_LOG = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, row_id, {key_col} AS raw_key, {detail_col} AS raw_detail,
                quarantine_reason, count(*) AS times_quarantined
            FROM (FROM {_validation_input_sql(name, 1)} UNION ALL FROM {_validation_input_sql(name, 2)})
            WHERE quarantine_reason IS NOT NULL GROUP BY ALL"""
        for name, key_col, detail_col in (
            ("customers", "customer_id", "customer_city"),
            ("products", "product_id", "product_category_name"),
            ("sellers", "seller_id", "seller_city"),
            ("orders", "order_id", "order_status"),
            ("items", "order_id", "price"),
        )
    )
)

RESTART_AFTER_STOP = statement(f"""
    SELECT 1 AS attempt, {_first_load_key_count_sql("customer")} AS customer_rows,
        {_first_load_key_count_sql("product")} AS product_rows, {_first_load_key_count_sql("seller")} AS seller_rows,
        {_FIRST_LOAD_DAY_COUNT} AS date_rows, count(*) AS fact_rows, 5::BIGINT AS audit_rows,
        {total("price")} AS price_total, {_FIRST_WATERMARK} AS mark
    FROM first_facts
    UNION ALL
    SELECT attempt, {_count_sql("dim_customer")}, {_count_sql("dim_product")}, {_count_sql("dim_seller")},
        {_count_sql('''(SELECT order_purchase_timestamp::DATE AS day FROM first_orders
            UNION SELECT order_purchase_timestamp::DATE FROM second_orders) WHERE day IS NOT NULL''')},
        {_count_sql("facts_of_two_loads")}, 5 * (attempt - 1),
        (SELECT {total("price")} FROM facts_of_two_loads), if(attempt = 2, {_FIRST_WATERMARK}, {_LAST_WATERMARK})
    FROM (VALUES (2), (3)) attempts(attempt)""")

STRICT_LOAD = statement(
    f"""
    SELECT 1 AS run_no, if(first_ok, 'loaded', 'failed') AS outcome, first_breaks AS breaking_rows,
        {_first_load_key_count_sql("customer")} AS customer_rows, {_FIRST_LOAD_DAY_COUNT} AS date_rows,
        if(first_ok, {_count_sql("first_facts")}, 0) AS fact_rows, 5 * first_ok::BIGINT AS audit_rows,
        if(first_ok, {_FIRST_WATERMARK}, NULL) AS mark
    FROM first_run
    UNION ALL
    SELECT 2, if(second_ok, 'loaded', 'failed'), second_breaks, {_count_sql("dim_customer")},
        (SELECT count(DISTINCT order_purchase_timestamp::DATE)
            FROM (FROM first_orders UNION ALL FROM taken_next)),
        CASE WHEN second_ok THEN {_count_sql("facts_of_two_loads")}
            WHEN first_ok THEN {_count_sql("first_facts")} ELSE 0 END,
        5 * (first_ok::BIGINT + second_ok::BIGINT),
        CASE WHEN second_ok THEN {_LAST_WATERMARK} WHEN first_ok THEN {_FIRST_WATERMARK} END
    FROM first_run, second_run""",
    {
        "breaking": f"SELECT raw_order_id AS order_id, batch_no FROM clean_items WHERE NOT {USABLE_ITEM_CONDITION}",
        "first_run": """
            SELECT count(*) AS first_breaks, count(*) = 0 AS first_ok
            FROM breaking SEMI JOIN first_orders USING (order_id) WHERE batch_no <= 21""",
        "taken_next": """
            SELECT clean_orders.* FROM clean_orders, first_run
            WHERE NOT first_ok OR row_id IN (SELECT row_id FROM second_orders)""",
        "second_run": """
            SELECT count(*) AS second_breaks, count(*) = 0 AS second_ok
            FROM breaking SEMI JOIN taken_next USING (order_id)""",
    },
)

SCAN_ALL_SOURCES = union_all_sql(
    f"""SELECT '{source.name}' AS source_table, count(*) AS row_count,
            coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS missing_values,
            coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS characters
        FROM (SELECT [{", ".join(map(present, source.columns))}] AS texts
            FROM {source.archive_table})""" for source in SOURCES
)

DIM_CUSTOMER = statement("FROM dim_customer")

DIM_PRODUCT = statement("FROM dim_product")

DIM_SELLER = statement("FROM dim_seller")

DIM_DATE = statement("FROM dim_date")

CHECK_REQUIRED_COLUMNS = statement(
    """SELECT file_name, coalesce(quarantine_reason, 'valid') AS outcome, count(*) AS record_count
    FROM judged_records GROUP BY ALL""",
    FILE_CTES,
)

UPSERT_DIMENSION = statement(
    """
    SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customer), 'replaced', 'inserted')
        AS action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM dim_customer ANTI JOIN incoming USING (customer_id)""",
    {
        **FILE_CTES,
        "incoming": f"""
            SELECT * EXCLUDE (row_id)
            FROM (SELECT row_id, {CLEANED_CUSTOMER_COLUMNS} FROM judged_records
                WHERE quarantine_reason IS NULL)
            QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)""",
    },
)

UPSERT_FACT = statement(
    f"""
    SELECT purchase_month,
        count(*) FILTER (old_month = purchase_month) AS rows_before,
        count(*) FILTER (old_month IS NULL) AS inserted,
        count(*) FILTER (old_month = new_month AND differs) AS changed,
        count(*) FILTER (old_month <> purchase_month) AS moved_in,
        count(*) FILTER (new_month <> purchase_month) AS moved_out,
        count(*) FILTER (new_month = purchase_month) AS rows_after,
        {total("if(new_month = purchase_month, price, 0)")} AS price_after
    FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS purchase_month FROM compared)
    GROUP BY purchase_month""",
    {
        "compared": f"""
            SELECT old_month, {_MONTH} AS new_month, price,
                fact_key IN (SELECT fact_key FROM (FROM facts EXCEPT FROM first_facts)) AS differs
            FROM facts
            LEFT JOIN (SELECT fact_key, {_MONTH} AS old_month FROM first_facts) USING (fact_key)"""
    },
)

BACKFILL_PERIOD = statement(
    f"""
    SELECT {_MONTH} AS purchase_month, count(*) AS fact_rows,
        count(*) FILTER (order_status = 'delivered') AS delivered_rows, {total("price")} AS price_total
    FROM (FROM rebuilt UNION ALL FROM facts_of_two_loads ANTI JOIN rebuilt USING (fact_key))
    GROUP BY ALL""",
    {"rebuilt": "FROM facts WHERE date_key BETWEEN 20240701 AND 20240930"},
)

STAR_EXPORT = statement("""
    SELECT fact_key, order_status, price, freight_value, delivery_time_days, customer_unique_id,
        customer_city, customer_state, product_category_name, product_weight_g, seller_city,
        seller_state, date, quarter, is_weekend
    FROM facts LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id) LEFT JOIN dim_date USING (date_key)""")

CHECK_MIN_PAYMENT = statement(
    "FROM judged_payments WHERE quarantine_reason IS NOT NULL"
)

PAYMENTS_OF_NEW_ORDERS = statement("""
    SELECT * EXCLUDE (raw_order_id) FROM clean_payments
    WHERE raw_order_id IN (SELECT order_id FROM second_orders)""")

STAR_SCHEMA_INIT = statement(
    union_all_sql(
        f"""SELECT '{table}' AS table_name, '{primary_key}' AS primary_key, {column_count} AS column_count,
            count(*) AS row_count FROM {relation}"""
        for table, primary_key, column_count, relation in (
            ("dim_customer", "customer_id", 5, "dim_customer"),
            ("dim_product", "product_id", 9, "dim_product"),
            ("dim_seller", "seller_id", 4, "dim_seller"),
            ("dim_date", "date_key", 9, "dim_date"),
            ("fact_orders", "fact_key", 13, "facts"),
        )
    )
)

SINK_QUARANTINE = statement(f"""
    FROM (FROM {_validation_input_sql("customers", 1)} UNION ALL FROM judged_customers)
    WHERE quarantine_reason IS NOT NULL""")

SINK_RUN_AUDIT = statement(
    union_all_sql(
        f"SELECT 1 AS run_no, '{name}' AS source_table, {_COUNTS} FROM judged_{name}"
        for name in LOADED_SOURCES
    )
)

WATERMARK_STATE = statement(f"""
    SELECT run_no, if(run_no = 2, {_LAST_WATERMARK}, {_FIRST_WATERMARK}) AS last_purchase,
        if(run_no = 1, {_FIRST_WATERMARK}, {_LAST_WATERMARK}) AS mark,
        count(*) FILTER (pending OR {_LAST_WATERMARK} IS NULL) AS pending_rows
    FROM (SELECT run_no, run_no = 1 AND row_id IN (SELECT row_id FROM second_orders) AS pending
        FROM clean_orders, (VALUES (1), (2), (3)) runs(run_no))
    GROUP BY run_no""")

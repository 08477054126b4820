"""DuckDB SQL reference implementation of validation, cleaning and the star schema, for testing the operators."""

import re
from collections.abc import Callable, Iterable, Mapping

from tillhouse.functions.sql import (
    round_to_cents,
    day_key,
    integer,
    label,
    money,
    number,
    present,
    rounded_divide,
    seconds_between,
    time,
    title_case,
    trim,
)
from tillhouse.sources import catalog
from tillhouse.sources.catalog import (
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_NUMERIC_COLUMNS,
    Source,
)

LOADED_SOURCES = ("customers", "products", "sellers", "orders", "items")
ORDER_BY_LATEST = "ORDER BY batch_no DESC, row_id DESC"
USABLE_ITEM_CONDITION = (
    "(order_item_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL)"
)

_DELIVERY_SECONDS = seconds_between(
    "order_purchase_timestamp", "order_delivered_customer_date"
)


def apply_to_columns(transform: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build a SELECT list that applies ``transform`` to each column."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def latest_per_key(relation: str, key: str) -> str:
    """Build a query that selects the latest row per key."""
    return f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} {ORDER_BY_LATEST}) = 1"


def _required_rules(*columns: str) -> str:
    return " ".join(
        f"WHEN {c} IS NULL THEN 'Missing required column: {c}'" for c in columns
    )


def _state(column: str) -> str:
    return f"WHEN length({trim(column)}) IS DISTINCT FROM 2 THEN 'Invalid state length (must be 2)'"


def _amount_rule(column: str, display_name: str) -> str:
    return f"WHEN coalesce({number(column)}, -1) < 0 THEN '{display_name} less than 0.0 or invalid'"


def _validation_sql(source: Source, rules: str) -> str:
    source_query = f"SELECT * REPLACE ({apply_to_columns(present, source.columns)}) FROM {source.archive_table}"
    return f"SELECT *, CASE {rules} END AS quarantine_reason FROM ({source_query})"


def _calendar_columns(date_expr: str) -> str:
    return f"""
        {day_key(date_expr)} AS date_key, {date_expr} AS date, year({date_expr})::INTEGER AS year,
        month({date_expr})::INTEGER AS month, day({date_expr})::INTEGER AS day,
        quarter({date_expr})::INTEGER AS quarter, isodow({date_expr})::INTEGER AS day_of_week,
        dayname({date_expr}) AS day_name, (isodow({date_expr}) > 5)::INTEGER AS is_weekend"""


def _facts_sql(orders: str, item_filter: str = "true") -> str:
    usable_items = f"(FROM clean_items WHERE {USABLE_ITEM_CONDITION} AND {item_filter})"
    return f"""
        SELECT o.order_id || '_' || order_item_id AS fact_key, o.order_id, order_item_id,
            customer_id, product_id, seller_id, {day_key("order_purchase_timestamp")} AS date_key,
            order_status, order_purchase_timestamp, order_delivered_customer_date, price,
            freight_value, {rounded_divide(_DELIVERY_SECONDS, "86400")} AS delivery_time_days
        FROM ({latest_per_key(usable_items, "raw_order_id, order_item_id")}) i
        JOIN ({latest_per_key(orders, "order_id")}) o ON i.raw_order_id = o.order_id"""


CUSTOMER_RULES = f"""
    {_required_rules("customer_id", "customer_unique_id", "customer_state")} {_state("customer_state")}"""

CLEANED_CUSTOMER_COLUMNS = f"""
    {apply_to_columns(trim, ["customer_id", "customer_unique_id"])},
    {apply_to_columns(integer, ["customer_zip_code_prefix"])},
    {title_case(trim("customer_city"))} AS customer_city,
    upper({trim("customer_state")}) AS customer_state"""

# Shared CTEs in dependency order: each must come after those it references.
CTES = {
    "judged_customers": _validation_sql(catalog.CUSTOMERS, CUSTOMER_RULES),
    "judged_products": _validation_sql(catalog.PRODUCTS, _required_rules("product_id")),
    "judged_sellers": _validation_sql(
        catalog.SELLERS,
        f"{_required_rules('seller_id', 'seller_state')} {_state('seller_state')}",
    ),
    "judged_orders": _validation_sql(
        catalog.ORDERS,
        _required_rules(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp"
        ),
    ),
    "judged_items": _validation_sql(
        catalog.ITEMS,
        f"""{_required_rules("order_id", "order_item_id", "product_id", "seller_id", "price")}
        {_amount_rule("price", "Price")}""",
    ),
    "judged_payments": _validation_sql(
        catalog.PAYMENTS,
        f"{_required_rules('order_id', 'payment_value')} {_amount_rule('payment_value', 'Payment value')}",
    ),
    "clean_customers": f"""
        SELECT {CLEANED_CUSTOMER_COLUMNS}, batch_no, row_id
        FROM judged_customers WHERE quarantine_reason IS NULL""",
    "clean_products": f"""
        SELECT {apply_to_columns(trim, ["product_id"])}, {apply_to_columns(label, ["product_category_name"])},
            {apply_to_columns(integer, PRODUCT_NUMERIC_COLUMNS)}, batch_no, row_id
        FROM judged_products WHERE quarantine_reason IS NULL""",
    "clean_sellers": f"""
        SELECT {apply_to_columns(trim, ["seller_id"])}, {apply_to_columns(integer, ["seller_zip_code_prefix"])},
            {title_case(trim("seller_city"))} AS seller_city,
            upper({trim("seller_state")}) AS seller_state, batch_no, row_id
        FROM judged_sellers WHERE quarantine_reason IS NULL""",
    "clean_orders": f"""
        SELECT row_id, {apply_to_columns(trim, ["order_id", "customer_id"])},
            lower({trim("order_status")}) AS order_status, {apply_to_columns(time, ORDER_TIMESTAMP_COLUMNS)}, batch_no
        FROM judged_orders WHERE quarantine_reason IS NULL""",
    "clean_items": f"""
        SELECT row_id, {apply_to_columns(trim, ["order_id"])}, {apply_to_columns(integer, ["order_item_id"])},
            {apply_to_columns(trim, ["product_id", "seller_id"])}, {apply_to_columns(money, ["price", "freight_value"])},
            batch_no, raw.order_id AS raw_order_id
        FROM judged_items raw WHERE quarantine_reason IS NULL""",
    "clean_payments": f"""
        SELECT {apply_to_columns(trim, ["order_id"])}, {apply_to_columns(integer, ["payment_sequential"])},
            lower({trim("payment_type")}) AS payment_type, {apply_to_columns(integer, ["payment_installments"])},
            {apply_to_columns(money, ["payment_value"])}, batch_no, raw.order_id AS raw_order_id
        FROM judged_payments raw WHERE quarantine_reason IS NULL""",
    **{
        f"dim_{name}": f"""
            SELECT * EXCLUDE (batch_no, row_id) FROM ({latest_per_key(f"clean_{name}s", f"{name}_id")})"""
        for name in ("customer", "product", "seller")
    },
    "dim_date": f"""
        SELECT DISTINCT {_calendar_columns("order_purchase_timestamp::DATE")}
        FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL""",
    "last_orders": latest_per_key("clean_orders", "order_id"),
    "facts": _facts_sql("clean_orders"),
    "first_orders": "FROM clean_orders WHERE batch_no <= 21",
    "first_mark": "SELECT max(order_purchase_timestamp) AS mark FROM first_orders",
    "first_facts": _facts_sql("first_orders", "batch_no <= 21"),
    "offered_again": f"""
        SELECT judged_orders.* FROM judged_orders, first_mark
        WHERE mark IS NULL OR {time("order_purchase_timestamp")} > mark""",
    "second_orders": "FROM clean_orders SEMI JOIN offered_again USING (row_id)",
    "second_facts": _facts_sql("second_orders"),
    "facts_of_two_loads": """
        FROM second_facts UNION ALL FROM first_facts ANTI JOIN second_facts USING (fact_key)""",
}


def statement(query: str, extra_ctes: Mapping[str, str] | None = None) -> str:
    """Build a complete SQL statement by prepending the CTEs that ``query`` depends on."""
    required_ctes: list[str] = []
    for name, cte_sql in reversed({**CTES, **(extra_ctes or {})}.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({cte_sql})")
    return (
        f"WITH {', '.join(required_ctes)} SELECT * FROM ({query})"
        if required_ctes
        else query
    )


SPLIT_VALID_INVALID = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, row_id, quarantine_reason IS NULL AS is_valid,
            quarantine_reason FROM judged_{name}"""
        for name in LOADED_SOURCES
    )
)

CHECK_REQUIRED_VALUES = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, row_id, quarantine_reason FROM judged_{name}
            WHERE quarantine_reason LIKE 'Missing%'"""
        for name in LOADED_SOURCES
    )
)

CHECK_STATE_LENGTH = statement(
    union_all_sql(
        f"""SELECT '{name}s' AS source_table, row_id, reason AS quarantine_reason
            FROM (SELECT row_id, CASE {_state(f"{name}_state")} END AS reason FROM judged_{name}s)
            WHERE reason IS NOT NULL""" for name in ("customer", "seller")
    )
)

CHECK_MIN_PRICE = statement(f"""
    SELECT row_id, reason AS quarantine_reason
    FROM (SELECT row_id, CASE {_amount_rule("price", "Price")} END AS reason FROM judged_items)
    WHERE reason IS NOT NULL""")

CLEAN_ORDERS = statement("FROM clean_orders")

CLEAN_ITEMS = statement("SELECT * EXCLUDE (raw_order_id) FROM clean_items")

CLEAN_PAYMENTS = statement("SELECT * EXCLUDE (raw_order_id) FROM clean_payments")

DEDUPE_LAST_WINS = statement("FROM last_orders")

FACT_ORDERS = statement("FROM facts")

FACT_ORDERS_DIRECT = statement(f"""
    SELECT i.row_id AS item_row_id, o.row_id AS order_row_id,
        order_id || '_' || order_item_id AS fact_key, order_id, order_item_id, customer_id,
        product_id, seller_id, coalesce({day_key("order_purchase_timestamp")}, 19700101) AS date_key,
        order_status, order_purchase_timestamp, order_delivered_customer_date, price, freight_value,
        {round_to_cents(f"({_DELIVERY_SECONDS}::DOUBLE / 86400)")} AS delivery_time_days
    FROM clean_items i JOIN clean_orders o USING (order_id)""")

WATERMARK_FILTER = statement("SELECT * EXCLUDE (quarantine_reason) FROM offered_again")

WATERMARK_ADVANCE = statement("""
    SELECT mark AS old_mark,
        (SELECT max(order_purchase_timestamp) FROM clean_orders) AS new_mark,
        (SELECT count(*) FROM second_orders) AS taken_rows
    FROM first_mark""")

SEMI_JOIN_NEW_ORDERS = statement(
    """
    SELECT * EXCLUDE (quarantine_reason) FROM judged_items SEMI JOIN second_orders USING (order_id)"""
)

TRIM_STRINGS = statement(
    f"SELECT row_id, {apply_to_columns(trim, catalog.CUSTOMERS.columns)} FROM judged_customers"
)

NORMALIZE_CASE = statement(
    union_all_sql(
        f"""SELECT '{name}' AS source_table, {column} AS raw_value, {case_func}({trim(column)}) AS code,
            count(*) AS row_count FROM judged_{name} GROUP BY ALL"""
        for name, column, case_func in (
            ("customers", "customer_state", "upper"),
            ("sellers", "seller_state", "upper"),
            ("orders", "order_status", "lower"),
            ("payments", "payment_type", "lower"),
        )
    )
)

TITLE_CASE = statement(
    f"""
    SELECT row_id, customer_city, {title_case(trim("customer_city"))} AS city_name FROM judged_customers"""
)

IMPUTE_CATEGORY = statement(f"""
    SELECT row_id, coalesce({trim("product_category_name")}, 'unknown') AS category,
        product_category_name IS NULL AS imputed
    FROM judged_products""")

CATEGORY_LABEL = statement(f"""
    SELECT row_id, product_category_name, {label("product_category_name")} AS label
    FROM judged_products""")

_TIMES = f"(SELECT row_id, {apply_to_columns(time, ORDER_TIMESTAMP_COLUMNS)} FROM judged_orders)"

PARSE_TIMESTAMPS = statement(f"FROM {_TIMES}")

FORMAT_TIMESTAMPS = statement(
    f"SELECT row_id, {apply_to_columns('{}::VARCHAR'.format, ORDER_TIMESTAMP_COLUMNS)} FROM {_TIMES}"
)

DATE_KEY = statement(f"""
    SELECT row_id, {day_key("order_purchase_timestamp")} AS date_key,
        coalesce(date_key, 19700101) AS date_key_or_default
    FROM {_TIMES}""")

CALENDAR_ATTRIBUTES = statement(
    f"SELECT row_id, {_calendar_columns('order_purchase_timestamp::DATE')} FROM {_TIMES}"
)

DELIVERY_TIME_DAYS = statement(
    f"SELECT row_id, {rounded_divide(_DELIVERY_SECONDS, '86400')} AS delivery_time_days FROM {_TIMES}"
)

ROUND_MONEY = statement(
    f"SELECT row_id, {apply_to_columns(money, ['price', 'freight_value'])} FROM judged_items"
)

FACT_KEY = statement(
    "SELECT row_id, order_id || '_' || order_item_id AS fact_key FROM clean_items"
)

"""DuckDB SQL queries that return held-out examples with baseline predictions for testing the models."""

from tillhouse.functions.sql import total
from tillhouse.operators.sql import statement

ROUTE_MEDIAN_DAYS = statement(
    """
    SELECT fact_key, days AS actual_days,
        coalesce(usual, (SELECT median(days::DOUBLE) FROM examples WHERE training)) AS baseline
    FROM examples
    LEFT JOIN (SELECT route, median(days::DOUBLE) AS usual FROM examples WHERE training GROUP BY ALL)
        USING (route)
    WHERE NOT training AND baseline IS NOT NULL""",
    {"examples": """
            SELECT fact_key, delivery_time_days AS days, date_key < 20240701 AS training,
                concat(seller_state, '>', customer_state) AS route
            FROM facts LEFT JOIN dim_seller USING (seller_id) LEFT JOIN dim_customer USING (customer_id)
            WHERE order_status = 'delivered' AND delivery_time_days >= 0"""},
)

STATE_LATE_SHARE = statement(
    """
    SELECT order_id, is_late,
        coalesce(usual, (SELECT avg(is_late::INTEGER) FROM examples WHERE training)) AS baseline
    FROM examples
    LEFT JOIN (SELECT state, avg(is_late::INTEGER) AS usual FROM examples WHERE training GROUP BY ALL)
        USING (state)
    WHERE NOT training AND baseline IS NOT NULL""",
    {
        "examples": """
            SELECT order_id, coalesce(customer_state, '') AS state,
                order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late,
                order_purchase_timestamp < '2024-07-01' AS training
            FROM last_orders LEFT JOIN dim_customer USING (customer_id)
            WHERE order_status = 'delivered' AND is_late IS NOT NULL AND training IS NOT NULL"""
    },
)

WEEKDAY_MEAN_REVENUE = statement(
    f"""
    SELECT customer_state, date, {total("if(day = date, amount, 0)")} AS actual_revenue,
        sum(if(day BETWEEN '2024-08-06' AND '2024-09-30' AND isodow(day) = isodow(date), amount, 0))
            / 8::DOUBLE AS baseline
    FROM (SELECT customer_state, DATE '2024-10-01' + unnest(range(28))::INTEGER AS date
        FROM daily WHERE day < '2024-10-01' GROUP BY customer_state)
    JOIN daily USING (customer_state) GROUP BY ALL""",
    {"daily": """
            SELECT customer_state, order_purchase_timestamp::DATE AS day, sum(price) AS amount
            FROM facts JOIN dim_customer USING (customer_id) GROUP BY ALL"""},
)

"""The business reports in plain SQL (DuckDB), to test them against."""

from tillhouse.functions.sql import (
    integer,
    mean,
    present,
    rounded_divide,
    seconds_between,
    total,
    trim,
)
from tillhouse.operators.sql import statement

_PERIODS = """unnest([strftime(day, '%Y-%m'), strftime(day, '%Y-Q') || quarter(day),
    strftime(day, '%Y'), 'ALL'])"""

REPORT_STEPS = {
    "delivered_facts": "FROM facts WHERE order_status = 'delivered'",
    "sales": """
        SELECT *, order_purchase_timestamp::DATE AS day, year(day) * 12 + month(day) - 1 AS month_no
        FROM delivered_facts WHERE date_key IS NOT NULL""",
    "customer_sales": "FROM sales JOIN dim_customer USING (customer_id)",
    "timed_deliveries": """
        FROM delivered_facts JOIN dim_customer USING (customer_id)
        WHERE delivery_time_days IS NOT NULL""",
    "by_month": f"""
        SELECT year, month, {total("price")} AS monthly_revenue
        FROM delivered_facts JOIN dim_date USING (date_key) GROUP BY ALL""",
    "best_sellers": f"""
        SELECT seller_id, seller_city, seller_state, {total("price")} AS total_revenue
        FROM delivered_facts JOIN dim_seller USING (seller_id)
        GROUP BY ALL ORDER BY total_revenue DESC, seller_id LIMIT 10""",
    "speed_by_state": f"""
        SELECT customer_state, {mean("delivery_time_days")} AS avg_delivery_time_days,
            count(DISTINCT order_id) AS delivered_orders_count
        FROM timed_deliveries GROUP BY customer_state""",
    "size_by_state": """
        SELECT customer_state, count(DISTINCT order_id) AS total_orders
        FROM facts JOIN dim_customer USING (customer_id) GROUP BY ALL""",
}


def _build_report_sql(select: str, **steps: str) -> str:
    return statement(select, {**REPORT_STEPS, **steps})


REVENUE_BY_MONTH = _build_report_sql("FROM by_month ORDER BY year, month")

TOP_SELLERS = _build_report_sql(
    "FROM best_sellers ORDER BY total_revenue DESC, seller_id"
)

DELIVERY_TIME_BY_STATE = _build_report_sql(
    "FROM speed_by_state ORDER BY avg_delivery_time_days, customer_state"
)

ORDERS_BY_STATE = _build_report_sql(
    "FROM size_by_state ORDER BY total_orders DESC, customer_state"
)

KPI_REPORT = _build_report_sql("""
    SELECT kpi, position::INTEGER AS position, label, seller_city, seller_state, amount, order_count
    FROM (
        SELECT 'revenue_by_month' AS kpi, row_number() OVER (ORDER BY year, month) AS position,
            printf('%04d-%02d', year, month) AS label, monthly_revenue AS amount
        FROM by_month
        UNION ALL BY NAME
        SELECT 'top_sellers' AS kpi,
            row_number() OVER (ORDER BY total_revenue DESC, seller_id) AS position,
            seller_id AS label, seller_city, seller_state, total_revenue AS amount
        FROM best_sellers
        UNION ALL BY NAME
        SELECT 'delivery_time_by_state' AS kpi,
            row_number() OVER (ORDER BY avg_delivery_time_days, customer_state) AS position,
            customer_state AS label, avg_delivery_time_days AS amount,
            delivered_orders_count AS order_count
        FROM speed_by_state
        UNION ALL BY NAME
        SELECT 'orders_by_state' AS kpi,
            row_number() OVER (ORDER BY total_orders DESC, customer_state) AS position,
            customer_state AS label, total_orders AS order_count
        FROM size_by_state)""")

REVENUE_BY_CATEGORY = _build_report_sql(f"""
    SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY year), 0)::DOUBLE AS revenue_share
    FROM (SELECT year(day)::INTEGER AS year, product_category_name, count(*) AS item_count,
            count(DISTINCT order_id) AS order_count, {total("price")} AS revenue,
            {total("freight_value")} AS freight
        FROM sales JOIN dim_product USING (product_id) GROUP BY ALL)""")

REVENUE_ROLLUP = _build_report_sql(f"""
    SELECT period, coalesce(state, 'ALL') AS customer_state, {total("price")} AS revenue,
        count(*) AS item_count, count(DISTINCT order_id) AS order_count
    FROM (SELECT order_id, price, customer_state AS state, {_PERIODS} AS period FROM customer_sales)
    GROUP BY period, ROLLUP (state)""")

REVENUE_BY_WEEKDAY = _build_report_sql(f"""
    SELECT day_of_week, day_name, is_weekend, count(DISTINCT date_key) AS day_count,
        count(DISTINCT order_id) AS order_count, {total("price")} AS revenue,
        {rounded_divide("revenue", "day_count", 20)} AS revenue_per_day
    FROM dim_date LEFT JOIN delivered_facts USING (date_key)
    GROUP BY day_of_week, day_name, is_weekend""")

REVENUE_TREND = _build_report_sql(
    f"""
    SELECT d.customer_state, date, {total("if(day = date, amount, 0)")} AS revenue,
        {total("if(day > date - 7, amount, 0)")} AS revenue_7d,
        {total("if(day > date - 28, amount, 0)")} AS revenue_28d,
        {total("if(year(day) = year(date), amount, 0)")} AS revenue_ytd
    FROM every_day d
    LEFT JOIN daily s ON s.customer_state = d.customer_state AND day BETWEEN date - 366 AND date
    GROUP BY ALL""",
    daily="SELECT customer_state, day, sum(price) AS amount FROM customer_sales GROUP BY ALL",
    every_day="""
        SELECT customer_state, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
        FROM daily GROUP BY customer_state""",
)

TOP_SELLERS_BY_MONTH = _build_report_sql(
    """
    SELECT (r.month_no // 12)::INTEGER AS year, (r.month_no % 12 + 1)::INTEGER AS month, r.position,
        r.seller_id, r.seller_state, r.revenue, p.position AS previous_position
    FROM ranked r LEFT JOIN ranked p ON p.seller_id = r.seller_id AND p.month_no = r.month_no - 1
    WHERE r.position <= 10""",
    ranked=f"""
        SELECT month_no, seller_id, seller_state, {total("price")} AS revenue,
            (row_number() OVER (PARTITION BY month_no ORDER BY sum(price) DESC, seller_id))::INTEGER
                AS position
        FROM sales JOIN dim_seller USING (seller_id) GROUP BY month_no, seller_id, seller_state""",
)

SELLER_SCORECARD = _build_report_sql(
    f"""
    SELECT seller_id, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_unique_id) AS buyer_count,
        {total("if(order_status = 'delivered', price, 0)")} AS delivered_revenue,
        {mean("if(order_status = 'delivered', delivery_time_days, NULL)")} AS avg_delivery_time_days,
        coalesce(reviews, 0) AS review_count, avg_review_score
    FROM dim_seller LEFT JOIN facts USING (seller_id) LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN scored USING (seller_id) GROUP BY seller_id, reviews, avg_review_score""",
    scored=f"""
        SELECT seller_id, count(*) AS reviews, {mean("score")} AS avg_review_score
        FROM (SELECT {trim(present("order_id"))} AS order_id, {integer("review_score")} AS score
            FROM (SELECT DISTINCT * FROM raw_reviews))
        JOIN (SELECT DISTINCT seller_id, order_id FROM facts) USING (order_id)
        WHERE score BETWEEN 1 AND 5 GROUP BY seller_id""",
)

DELIVERY_BY_ROUTE = _build_report_sql(f"""
    SELECT seller_state, customer_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
        {mean("delivery_time_days")} AS avg_delivery_time_days, {mean("freight_value")} AS avg_freight,
        count(*) FILTER (o.order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
            AS late_items
    FROM timed_deliveries JOIN dim_seller USING (seller_id) JOIN last_orders o USING (order_id)
    GROUP BY seller_state, customer_state""")

ORDER_STAGE_TIMES = _build_report_sql(
    """
    SELECT purchase_month, stage, n AS order_count, negative_count,
        ascending[(n + 1) // 2] AS median_seconds, ascending[(9 * n + 9) // 10] AS p90_seconds
    FROM (SELECT purchase_month, stage, count(*) FILTER (duration >= 0) AS n,
            count(*) FILTER (duration < 0) AS negative_count,
            list(duration ORDER BY duration) FILTER (duration >= 0) AS ascending
        FROM durations UNPIVOT (duration FOR stage IN (approval, handling, transit)) GROUP BY ALL)""",
    durations=f"""
        SELECT strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS purchase_month,
            {seconds_between("order_purchase_timestamp", "order_approved_at")} AS approval,
            {seconds_between("order_approved_at", "order_delivered_carrier_date")} AS handling,
            {seconds_between("order_delivered_carrier_date", "order_delivered_customer_date")} AS transit
        FROM last_orders WHERE order_purchase_timestamp IS NOT NULL""",
)

ORDER_BACKLOG = _build_report_sql(
    """
    SELECT date, count(bought) AS open_orders,
        count(bought) FILTER (promised >= bought AND promised < date) AS overdue_orders
    FROM (SELECT unnest(generate_series(min(bought), max(coalesce(arrived, bought)), INTERVAL 1 DAY))::DATE AS date
        FROM spans)
    LEFT JOIN spans ON bought <= date AND date < coalesce(arrived, 'infinity')
    GROUP BY date""",
    spans="""
        SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
            order_estimated_delivery_date::DATE AS promised
        FROM last_orders
        WHERE order_status NOT IN ('canceled', 'unavailable') AND bought IS NOT NULL
            AND if(arrived IS NULL, order_status <> 'delivered', arrived >= bought)""",
)

REVENUE_BY_STATE_AS_SOLD = _build_report_sql(
    f"""
    SELECT state AS customer_state, {total("if(then_state = state, price, 0)")} AS revenue_as_sold,
        {total("if(now_state = state, price, 0)")} AS revenue_latest,
        {total("if(now_state <> state, price, 0)")} AS revenue_moved_out,
        {total("if(then_state <> state, price, 0)")} AS revenue_moved_in
    FROM (SELECT *, unnest(list_distinct([then_state, now_state])) AS state FROM placed) GROUP BY state""",
    placed="""
        SELECT price, d.customer_state AS now_state, coalesce(
            last(v.customer_state ORDER BY v.batch_no, v.row_id) FILTER (v.batch_no <= came_in),
            first(v.customer_state ORDER BY v.batch_no, v.row_id)) AS then_state
        FROM facts JOIN (SELECT order_id, min(batch_no) AS came_in FROM clean_orders GROUP BY 1) USING (order_id)
        JOIN dim_customer d USING (customer_id) JOIN clean_customers v USING (customer_id)
        WHERE order_status = 'delivered' GROUP BY fact_key, price, now_state""",
)

BUYER_VALUE = _build_report_sql(f"""
    SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, {total("price")} AS revenue,
        min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
        (max(max(day)) OVER () - max(day))::INTEGER AS recency_days
    FROM customer_sales GROUP BY customer_unique_id""")

BUYER_COHORTS = _build_report_sql(
    f"""
    SELECT strftime(first_day, '%Y%m')::INTEGER AS cohort_month,
        (month_no - first_month_no)::INTEGER AS months_since,
        count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
        count(DISTINCT customer_unique_id) / cohort_size AS retention, {total("price")} AS revenue
    FROM customer_sales JOIN newcomers USING (customer_unique_id)
    GROUP BY cohort_month, months_since, cohort_size""",
    newcomers="""
        SELECT customer_unique_id, min(day) AS first_day, min(month_no) AS first_month_no,
            count(*) OVER (PARTITION BY min(month_no)) AS cohort_size
        FROM customer_sales GROUP BY customer_unique_id""",
)

BUYER_IDENTITY_GROUPS = _build_report_sql(
    """
    WITH RECURSIVE reach(buyer, lowest) AS (
        SELECT buyer, buyer FROM sightings
        UNION
        SELECT other, lowest FROM reach JOIN linked USING (buyer) WHERE lowest < other)
    SELECT buyer AS customer_unique_id, min(lowest) AS group_id,
        count(*) OVER (PARTITION BY min(lowest)) AS group_size
    FROM reach GROUP BY buyer""",
    sightings="""
        SELECT DISTINCT customer_id, customer_unique_id AS buyer FROM clean_customers
        WHERE customer_id <> '' AND customer_unique_id <> ''""",
    spokes="SELECT buyer, max(buyer) OVER (PARTITION BY customer_id) AS other FROM sightings",
    linked="SELECT buyer, other FROM spokes UNION SELECT other, buyer FROM spokes",
)

PRODUCTS_BOUGHT_TOGETHER = _build_report_sql(
    """
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.bought AS orders_a, b.bought AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM facts) / (a.bought * b.bought) AS lift
    FROM basket_lines a JOIN basket_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, orders_a, orders_b HAVING count(*) >= 3""",
    basket_lines="""
        SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS bought
        FROM facts GROUP BY order_id, product_id""",
)

# The exact figures that the estimates are measured against.

EXACT_ORDERS_BY_STATE = _build_report_sql("""
    SELECT customer_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_unique_id) AS buyer_count
    FROM facts JOIN dim_customer USING (customer_id) GROUP BY ALL""")

EXACT_BUYERS_BY_PERIOD = _build_report_sql(f"""
    SELECT period, count(*) AS item_count, count(DISTINCT customer_unique_id) AS buyer_count
    FROM (SELECT customer_unique_id, order_purchase_timestamp::DATE AS day, {_PERIODS} AS period
        FROM facts JOIN dim_customer USING (customer_id) WHERE date_key IS NOT NULL)
    GROUP BY ALL""")

DELIVERY_DAYS_BY_STATE = _build_report_sql("""
    SELECT customer_state, list(delivery_time_days ORDER BY delivery_time_days) AS days
    FROM timed_deliveries GROUP BY ALL""")

ITEM_ROWS_BY_KEY = _build_report_sql(
    """
    SELECT key_name, key_value, count(*) AS row_count
    FROM clean_items UNPIVOT (key_value FOR key_name IN (seller_id, product_id)) GROUP BY ALL"""
)

"""Shared SQL prefix for the plain SQL statements, over the raw tables, of what each analysis
returns. Tests run them in DuckDB over the same Parquet files and compare.

The prefix derives the model: current orders (latest ``loaded_at`` per order_id), distinct lines,
priced lines, sales lines and dated lines. Quotients use integer arithmetic on cents so they round
half away from zero exactly, as the Spark side does.
"""

MODEL_CTE = """
WITH cur_orders AS (
    SELECT order_id, customer_id, employee_id, shipper_id, new_order_date, loaded_at
    FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
),
uniq_lines AS (
    SELECT DISTINCT order_detail_id, order_id, product_id, quantity FROM order_details
),
priced AS (
    SELECT l.order_detail_id, l.order_id, l.product_id, l.quantity,
           p.product_name, p.supplier_id, p.category_id, p.price,
           l.quantity * p.price AS revenue
    FROM uniq_lines l JOIN products p ON l.product_id = p.product_id
),
sales AS (
    SELECT pl.*, o.customer_id, o.employee_id, o.shipper_id, o.new_order_date
    FROM priced pl JOIN cur_orders o ON pl.order_id = o.order_id
),
dated AS (
    SELECT pl.*, o.customer_id, o.employee_id, o.shipper_id, o.new_order_date
    FROM priced pl LEFT JOIN cur_orders o ON pl.order_id = o.order_id
),
anchor AS (
    SELECT max(new_order_date) AS anchor_date FROM cur_orders
)
"""


def half_up(num_cents: str, den: str) -> str:
    """SQL for round(num / den, 2) half away from zero, where ``num_cents`` is a whole number of
    hundredths and ``den`` a whole divisor; the result is a DECIMAL(18,2)."""
    n = f"CAST({num_cents} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"

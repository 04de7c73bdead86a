-- Every order line and order change converted, with its first invalid required column as its flaw.
-- uses: retail_clean_customers, retail_clean_products
WITH converted AS (
    SELECT line_no, changed_at,
           order_id IS NOT NULL
               AND line_no > min(line_no) OVER (PARTITION BY order_id, changed_at) AS repeated,
           product_id, customer_id, order_id, placed.as_date AS order_date,
           CASE WHEN shipped.as_date >= placed.as_date THEN shipped.as_date END AS ship_date,
           CASE WHEN units.as_integer > 0 THEN units.as_integer END AS quantity,
           CASE WHEN unit.as_money >= 0 THEN unit.as_money END AS unit_price,
           CASE WHEN discount.as_number BETWEEN 0 AND 100
                THEN discount.as_number::FLOAT END AS discount_pct,
           CASE WHEN total.as_money >= 0 THEN total.as_money END AS total_amount,
           payment.as_title AS payment_method,
           CASE WHEN upper(order_status)
                     IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
                THEN upper(order_status) END AS order_status
    FROM (FROM tidy_orders UNION ALL BY NAME FROM tidy_order_changes) t
    LEFT JOIN cell_dates placed ON placed.cell = t.order_date
    LEFT JOIN cell_dates shipped ON shipped.cell = t.ship_date
    LEFT JOIN cell_numbers units ON units.cell = t.quantity
    LEFT JOIN cell_numbers unit ON unit.cell = t.unit_price
    LEFT JOIN cell_numbers discount ON discount.cell = t.discount_pct
    LEFT JOIN cell_numbers total ON total.cell = t.total_amount
    LEFT JOIN cell_words payment ON payment.cell = t.payment_method
)
SELECT *, CASE WHEN order_id IS NULL THEN 'order_id'
               WHEN NOT EXISTS (FROM retail_clean_customers c
                                WHERE c.customer_id::VARCHAR = o.customer_id) THEN 'customer_id'
               WHEN NOT EXISTS (FROM retail_clean_products p
                                WHERE p.product_id = o.product_id) THEN 'product_id'
               WHEN order_date IS NULL THEN 'order_date'
               WHEN quantity IS NULL THEN 'quantity' END AS flaw
FROM converted o

WITH monthly AS (
    SELECT date_trunc('month', purchase_date)::DATE AS sales_month, product, sum(amount::DOUBLE) AS sales
    FROM purchases WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT a.sales_month, a.sales AS sales_a, b.sales AS sales_b
FROM monthly a LEFT JOIN monthly b ON a.sales_month = b.sales_month AND b.product = 'tent'
WHERE a.product = 'kettle'

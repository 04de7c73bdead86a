-- uses: retail_clean_orders
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM retail_clean_orders)
)
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS common_buyers,
       count(*) / sqrt(a.buyers * b.buyers) AS score
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 3

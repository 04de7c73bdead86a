-- uses: standing_orders
SELECT category, round(coalesce(fsum(total_amount), 0), 2) AS revenue,
       round(coalesce(fsum(total_amount) FILTER (cost IS NULL), 0), 2) AS uncosted_revenue,
       round(fsum(quantity * cost) FILTER (total_amount IS NOT NULL), 2) AS cost_of_goods,
       round(fsum(total_amount - quantity * cost), 2) AS gross_margin,
       fsum(total_amount - quantity * cost)
           / nullif(fsum(total_amount) FILTER (cost IS NOT NULL), 0) AS margin_share
FROM standing_orders JOIN retail_clean_products USING (product_id)
GROUP BY category

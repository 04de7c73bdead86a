-- The clean orders that were neither cancelled nor returned.
-- uses: retail_clean_orders
SELECT * FROM retail_clean_orders WHERE coalesce(order_status, '') NOT IN ('CANCELLED', 'RETURNED')

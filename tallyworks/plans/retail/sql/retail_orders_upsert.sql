-- uses: retail_clean_orders, winning_order_changes
SELECT *, 'kept' AS merge_action
FROM retail_clean_orders ANTI JOIN winning_order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE changed_at,
       if(order_id IN (SELECT order_id FROM retail_clean_orders), 'updated', 'inserted')
FROM winning_order_changes

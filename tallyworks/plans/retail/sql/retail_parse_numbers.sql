-- uses: cell_numbers
SELECT cell, count(*) AS occurrences, as_integer, as_number, as_money, as_price
FROM tidy_cells JOIN cell_numbers USING (cell)
WHERE source != 'changes'
  AND column_name IN ('loyalty_points', 'price', 'cost', 'stock_quantity', 'quantity',
                      'unit_price', 'discount_pct', 'total_amount')
GROUP BY ALL

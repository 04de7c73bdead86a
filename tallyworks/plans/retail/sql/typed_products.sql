-- Every product line converted, with the first required column that it lacks as its flaw.
-- uses: cell_numbers, cell_dates, cell_words
WITH converted AS (
    SELECT line_no,
           t.product_id IS NOT NULL
               AND line_no > min(line_no) OVER (PARTITION BY t.product_id) AS repeated,
           CASE WHEN regexp_full_match(t.product_id, 'P[0-9]+') THEN t.product_id END AS product_id,
           named.as_name AS product_name, kind.as_title AS category, maker.as_title AS brand,
           CASE WHEN sold.as_price >= 0 THEN sold.as_price END AS price,
           CASE WHEN paid.as_money >= 0 THEN paid.as_money END AS cost,
           if(stock.as_integer < 0, 0, stock.as_integer) AS stock_quantity,
           weight.as_measure::FLOAT AS weight_kg,
           created.as_date AS created_date, active.as_flag AS is_active
    FROM tidy_products t
    LEFT JOIN cell_words named ON named.cell = t.product_name
    LEFT JOIN cell_words kind ON kind.cell = t.category
    LEFT JOIN cell_words maker ON maker.cell = t.brand
    LEFT JOIN cell_numbers sold ON sold.cell = t.price
    LEFT JOIN cell_numbers paid ON paid.cell = t.cost
    LEFT JOIN cell_numbers stock ON stock.cell = t.stock_quantity
    LEFT JOIN cell_numbers weight ON weight.cell = t.weight_kg
    LEFT JOIN cell_dates created ON created.cell = t.created_date
    LEFT JOIN cell_words active ON active.cell = t.is_active
)
SELECT *, CASE WHEN product_id IS NULL THEN 'product_id'
               WHEN product_name IS NULL THEN 'product_name'
               WHEN category IS NULL THEN 'category'
               WHEN price IS NULL THEN 'price' END AS flaw
FROM converted

SELECT product, avg(amount::DOUBLE) AS average_spend FROM purchases GROUP BY product

SELECT days.customer_id, days.purchase_date, count(*) AS purchase_count,
       avg(amount::DOUBLE) AS seven_day_avg
FROM (SELECT DISTINCT customer_id, purchase_date FROM purchases) days
JOIN purchases ON purchases.customer_id = days.customer_id
              AND purchases.purchase_date BETWEEN days.purchase_date - 6 AND days.purchase_date
GROUP BY ALL

-- uses: retail_clean_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest(['email ' || email, 'phone ' || phone]) AS contact
    FROM retail_clean_customers
), ties AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), lowest(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM contacts
    UNION ALL
    SELECT ties.other, min(changed.group_id)
    FROM lowest changed
    JOIN ties USING (customer_id)
    JOIN recurring.lowest known ON known.customer_id = ties.other
    WHERE changed.group_id < known.group_id
    GROUP BY ties.other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest

-- Every customer line converted, with the first required column that it lacks as its flaw.
-- uses: cell_numbers, cell_dates, cell_words
WITH converted AS (
    SELECT line_no,
           t.customer_id IS NOT NULL
               AND line_no > min(line_no) OVER (PARTITION BY t.customer_id) AS repeated,
           id.as_integer AS customer_id, first_name, last_name,
           CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
                THEN lower(email) END AS email,
           CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 10 AND 15
                THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
           signup.as_date AS signup_date,
           if(country IN ('US', 'U.S.A.', 'United States'), 'USA', country) AS country,
           upper(state) AS state, postal_code, active.as_flag AS is_active,
           if(points.as_integer < 0, 0, points.as_integer) AS loyalty_points
    FROM tidy_customers t
    LEFT JOIN cell_numbers id ON id.cell = t.customer_id
    LEFT JOIN cell_numbers points ON points.cell = t.loyalty_points
    LEFT JOIN cell_dates signup ON signup.cell = t.signup_date
    LEFT JOIN cell_words active ON active.cell = t.is_active
)
SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_id'
               WHEN first_name IS NULL THEN 'first_name'
               WHEN last_name IS NULL THEN 'last_name'
               WHEN email IS NULL THEN 'email'
               WHEN signup_date IS NULL THEN 'signup_date' END AS flaw
FROM converted

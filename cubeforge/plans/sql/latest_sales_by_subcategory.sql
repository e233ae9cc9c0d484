WITH {clean_lines},
daily AS (
    SELECT lower(trim(p.subcategory)) AS subcategory, order_date, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS amount
    FROM clean JOIN products p USING (product_key)
    WHERE measure_group = 'Internet Sales' AND p.subcategory IS NOT NULL
    GROUP BY ALL HAVING sum(sales_amount) IS NOT NULL
)
SELECT subcategory, max(order_date) AS last_date, arg_max(amount, order_date) AS internet_sales
FROM daily GROUP BY subcategory

WITH {clean_lines},
held AS (
  SELECT DISTINCT sales_order_number AS o, product_code AS p
  FROM clean JOIN products USING (product_key) WHERE product_code IS NOT NULL
),
sold AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, pairs.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.p = pa JOIN sold b ON b.p = pb

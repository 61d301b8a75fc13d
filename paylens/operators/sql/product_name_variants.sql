-- Product texts grouped by normalised name.
SELECT lower(trim(regexp_replace(PRODUTO, '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'))) AS product,
       count(DISTINCT PRODUTO) AS variants, count(*) AS rows, CAST(max(length(PRODUTO)) AS INTEGER) AS max_chars
FROM order_rows WHERE PRODUTO IS NOT NULL GROUP BY 1

-- Total profit per product line, kept when the exact total exceeds the minimum.
SELECT ProductLine,
       CAST(round(sum(CAST(Profit AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalProfit
FROM IDENTIFIER(:view)
GROUP BY ProductLine
HAVING sum(CAST(Profit AS DECIMAL(28,8))) > CAST(:min_profit AS DECIMAL(38,8))
ORDER BY TotalProfit DESC, ProductLine

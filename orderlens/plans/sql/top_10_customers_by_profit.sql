-- The k customers with the largest total profit, ties by name.
SELECT CustomerName,
       CAST(round(sum(CAST(Profit AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalProfit
FROM IDENTIFIER(:view)
GROUP BY CustomerName
ORDER BY TotalProfit DESC, CustomerName
LIMIT :k

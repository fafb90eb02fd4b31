-- Customers whose unrounded mean discount exceeds the minimum.
SELECT CustomerName,
       round(avg(DISCOUNT), 4) AS AverageDiscountUsed,
       CAST(round(sum(CAST(Sales AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalSales
FROM IDENTIFIER(:view)
GROUP BY CustomerName
HAVING avg(DISCOUNT) > CAST(:min_discount AS DOUBLE)
ORDER BY AverageDiscountUsed DESC, CustomerName

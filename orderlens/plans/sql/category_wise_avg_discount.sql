-- Unweighted mean inferred discount per product line, four places.
SELECT ProductLine, round(avg(DISCOUNT), 4) AS AverageDiscount
FROM IDENTIFIER(:view)
GROUP BY ProductLine
ORDER BY AverageDiscount DESC, ProductLine

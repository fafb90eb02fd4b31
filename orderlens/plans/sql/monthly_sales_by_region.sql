-- Total sales per calendar year, month and country of the order date, to the cent.
SELECT CAST(year(OrderDate) AS INT) AS SalesYear,
       CAST(month(OrderDate) AS INT) AS SalesMonth,
       Country,
       CAST(round(sum(CAST(Sales AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalSales
FROM IDENTIFIER(:view)
GROUP BY 1, 2, 3
ORDER BY SalesYear, SalesMonth, TotalSales DESC, Country

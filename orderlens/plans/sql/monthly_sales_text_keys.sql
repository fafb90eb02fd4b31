-- The monthly report with the year and month as zero-padded text.
SELECT date_format(OrderDate, 'yyyy') AS SalesYear,
       date_format(OrderDate, 'MM') AS SalesMonth,
       Country,
       CAST(round(sum(CAST(Sales AS DECIMAL(28,8))), 2) AS DOUBLE) AS TotalSales
FROM IDENTIFIER(:view)
GROUP BY 1, 2, 3
ORDER BY SalesYear, SalesMonth, TotalSales DESC, Country

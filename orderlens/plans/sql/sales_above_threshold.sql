-- Single order lines whose sales exceed the threshold, largest first.
SELECT OrderNumber, OrderDate, CustomerName, ProductLine, Sales
FROM IDENTIFIER(:view)
WHERE Sales > :threshold
ORDER BY Sales DESC, OrderNumber ASC NULLS LAST, OrderDate ASC NULLS LAST, CustomerName, ProductLine

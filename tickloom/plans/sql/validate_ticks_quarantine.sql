SELECT TickId,
       CASE
           WHEN SoldAt IS NULL THEN 'no_time'
           WHEN SoldAt < TIMESTAMP '2000-01-01' OR SoldAt > ReceivedAt THEN 'bad_time'
           WHEN (isfinite(Price) AND Price > 0) IS NOT TRUE THEN 'bad_price'
           WHEN (isfinite(Quantity) AND Quantity > 0) IS NOT TRUE THEN 'bad_quantity'
           WHEN (isfinite(SaleValue) AND SaleValue > 0) IS NOT TRUE THEN 'bad_value'
           ELSE 'ok'
       END AS Verdict
FROM timed_ticks

SELECT 'ticks' AS Source, Symbol, SoldAt AS SaleDateTime, Price, Quantity, SaleValue
FROM timed_ticks
UNION ALL
SELECT 'ticks_legacy', Symbol, SoldAt, Price, Quantity, SaleValue FROM timed_legacy_ticks
UNION ALL
SELECT 'ticks_text', Symbol, SoldAt, Price, Quantity, SaleValue FROM timed_text_ticks
UNION ALL
SELECT 'ticks_typed', Symbol, timezone('UTC', SaleDateTime),
       Price::DOUBLE, Quantity::DOUBLE, SaleValue::DOUBLE
FROM ticks_typed

SELECT Market, Symbol, Ruling.TradingDay AS TradingDay,
       coalesce(
           sum(Price * Quantity) FILTER (InAuction) / sum(Quantity) FILTER (InAuction),
           last(Price ORDER BY SaleDateTime, TickId)
       ) AS ClosePrice,
       if(bool_or(InAuction), 'auction', 'last_trade') AS Basis,
       coalesce(sum(Quantity) FILTER (InAuction), 0) AS AuctionQuantity
FROM (
    SELECT t.*, p AS Ruling, p.Phase = 'close_auction' AS InAuction
    FROM trades t
    JOIN market_phases p ON p.Market = t.Market AND p.StartsAt <= t.SoldAt AND t.SoldAt < p.EndsAt
    QUALIFY row_number() OVER (PARTITION BY TickId ORDER BY p.StartsAt DESC, p.PhaseId DESC) = 1
)
WHERE Ruling.Phase IN ('continuous', 'close_auction')
GROUP BY ALL

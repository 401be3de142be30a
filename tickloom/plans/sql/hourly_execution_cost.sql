SELECT Market, HourOfDay, count(*) AS TradeCount,
       sum(Quantity * 20000 * Side * (Price - Mid) / Mid) / sum(Quantity) AS EffectiveSpreadBps,
       sum(Quantity * 20000 * Side * (LaterMid - Mid) / Mid) / sum(Quantity) AS PriceImpactBps
FROM (
    SELECT t.*, if(t.Price >= t.AskPrice, 1, -1) AS Side,
           (t.BidPrice + t.AskPrice) / 2 AS Mid, (q.BidPrice + q.AskPrice) / 2 AS LaterMid
    FROM quoted_trades t
    ASOF JOIN standing_quotes q
        ON t.Symbol = q.Symbol AND t.SaleDateTime::HUGEINT + 300000000000 >= q.QuoteDateTime
    WHERE t.Price >= t.AskPrice OR t.Price <= t.BidPrice
)
GROUP BY ALL

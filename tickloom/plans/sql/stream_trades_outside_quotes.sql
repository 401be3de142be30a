SELECT t.TickId, t.Symbol, t.Price, count(*) AS QuoteCount,
       min(BidPrice) AS LowestBid, max(AskPrice) AS HighestAsk
FROM trades t
JOIN usable_quotes q
    ON q.Symbol = t.Symbol
    AND q.QuoteDateTime <= t.SaleDateTime
    AND q.QuoteDateTime >= t.SaleDateTime::HUGEINT - 60000000000
GROUP BY t.TickId, t.Symbol, t.Price
HAVING t.Price < min(BidPrice) OR t.Price > max(AskPrice)

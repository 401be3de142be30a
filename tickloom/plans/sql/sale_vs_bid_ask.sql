SELECT TickId, Symbol, Price, QuoteId, BidPrice, AskPrice,
       SaleDateTime - QuoteDateTime AS QuoteAgeNanos,
       CASE
           WHEN QuoteId IS NULL THEN 'no_quote'
           WHEN Price < BidPrice THEN 'below_bid'
           WHEN Price = BidPrice THEN 'at_bid'
           WHEN Price < AskPrice THEN 'inside'
           WHEN Price = AskPrice THEN 'at_ask'
           ELSE 'above_ask'
       END AS PricePosition
FROM quoted_trades

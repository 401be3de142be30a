SELECT make_timestamp(QuoteDateTime // 1000 - (QuoteDateTime % 1000 < 0)::INT)::DATE AS QuoteDate,
       CASE
           WHEN Symbol IS NULL THEN 'no_symbol'
           WHEN QuoteDateTime IS NULL THEN 'no_time'
           WHEN BidPrice IS NULL OR AskPrice IS NULL THEN 'one_sided'
           WHEN NOT (isfinite(BidPrice) AND BidPrice > 0 AND isfinite(AskPrice) AND AskPrice > 0)
               THEN 'bad_price'
           WHEN BidPrice = AskPrice THEN 'locked'
           WHEN BidPrice > AskPrice THEN 'crossed'
           ELSE 'ok'
       END AS Verdict,
       count(*) AS RowCount, count(DISTINCT QuoteId) AS QuoteCount
FROM quotes
GROUP BY ALL

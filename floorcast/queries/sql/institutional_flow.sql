-- Mean daily net buying of foreign investors, trusts and dealers before each auction date.
-- uses: auctions, settings
WITH nets AS (
    SELECT trade_date, trim(category, (SELECT blanks FROM settings)) AS investor, buy - sell AS net
    FROM institutional_totals
), daily AS (
    SELECT trade_date,
           sum(net) FILTER (investor = 'Foreign_Investor') AS foreign_net,
           sum(net) FILTER (investor = 'Investment_Trust') AS trust_net,
           sum(net) FILTER (investor = 'Dealer_Hedging')
               + sum(net) FILTER (investor = 'Dealer_self') AS dealer_net
    FROM nets
    GROUP BY trade_date
), kept AS (
    SELECT *
    FROM (SELECT DISTINCT asof_date FROM auctions)
    LEFT JOIN daily ON trade_date BETWEEN asof_date - 41 AND asof_date - 1
    QUALIFY row_number() OVER (PARTITION BY asof_date ORDER BY trade_date DESC) BETWEEN 2 AND 11
)
SELECT asof_date, avg(COLUMNS('_net$'))
FROM (SELECT DISTINCT asof_date FROM auctions) LEFT JOIN kept USING (asof_date)
GROUP BY asof_date

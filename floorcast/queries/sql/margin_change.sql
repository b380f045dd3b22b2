-- Mean daily change in margin and short balances before each auction date.
-- uses: auctions
WITH daily AS (
    SELECT trade_date,
           avg(change) FILTER (category = 'MarginPurchase') AS margin_lots_chg,
           avg(change) FILTER (category = 'ShortSale') AS short_lots_chg,
           avg(change) FILTER (category = 'MarginPurchaseMoney') AS margin_money_chg
    FROM (SELECT *, today_balance - yesterday_balance AS change FROM margin_totals)
    GROUP BY trade_date
), kept AS (
    SELECT *
    FROM (SELECT DISTINCT asof_date FROM auctions)
    LEFT JOIN daily ON trade_date BETWEEN asof_date - 41 AND asof_date - 1
    QUALIFY row_number() OVER (PARTITION BY asof_date ORDER BY trade_date DESC) BETWEEN 2 AND 11
)
SELECT asof_date, round_even(avg(COLUMNS('_chg$')) * 1000, 0) / 1000
FROM (SELECT DISTINCT asof_date FROM auctions) LEFT JOIN kept USING (asof_date)
GROUP BY asof_date

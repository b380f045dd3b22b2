-- The price features for both run dates of pre_bid_bars.
-- uses: pre_bid_bars
SELECT days_ago, code, bid_start, computed_on, asof_date, count(trade_date)::INT AS session_count,
       arg_max(avg_price, trade_date) AS last_price,
       round_even(avg(avg_price ORDER BY session_no) * 1000, 0) / 1000 AS avg_price_10d,
       if(arg_min(avg_price, trade_date) = 0, 0,
          round_even((last_price - arg_min(avg_price, trade_date))
                     / arg_min(avg_price, trade_date) * 1000, 0) / 1000) AS return_10d,
       arg_max(amount, trade_date) AS last_amount,
       round_even(avg(amount), 0) AS avg_amount_10d,
       arg_max(high_price, trade_date) AS last_high,
       arg_max(low_price, trade_date) AS last_low,
       arg_max(trades, trade_date) AS last_trades,
       arg_max(shares, trade_date) AS last_shares,
       round_even(avg(trades), 0) AS avg_trades_10d,
       round_even(avg(shares), 0) AS avg_shares_10d
FROM pre_bid_bars
GROUP BY days_ago, code, bid_start, computed_on, asof_date

-- How large and how current each landed table is.
-- uses: settings
WITH latest AS (
    SELECT 'bid_info' AS table_name, count(*) AS row_count, max(update_time) AS latest_at
    FROM bid_info
    UNION ALL SELECT 'auction_payloads', count(*), max(fetched_at) FROM auction_payloads
    UNION ALL SELECT 'price_payloads', count(*), max(fetched_at) FROM price_payloads
    UNION ALL SELECT 'filing_pages', count(*), max(fetched_at) FROM filing_pages
    UNION ALL SELECT 'statement_pages', count(*), max(fetched_at) FROM statement_pages
    UNION ALL SELECT 'revenue_pages', count(*), max(fetched_at) FROM revenue_pages
    UNION ALL SELECT 'listed_bars', count(*), max(trade_date) FROM listed_bars
    UNION ALL SELECT 'institutional_totals', count(*), max(trade_date) FROM institutional_totals
    UNION ALL SELECT 'margin_totals', count(*), max(trade_date) FROM margin_totals
    UNION ALL SELECT 'index_bars', count(*), max(trade_date) FROM index_bars
    UNION ALL SELECT 'training_runs', count(*), max(trained_at) FROM training_runs
)
SELECT *, ((SELECT run_date FROM settings) - latest_at::DATE)::INT AS days_behind FROM latest

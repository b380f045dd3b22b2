-- The requests that the collector should retry, with how many auctions wait for each.
-- uses: auctions, fetch_verdicts, latest_filing_asof, revenue_months_asof
WITH needs AS (
    SELECT 'price_payloads' AS source_table, code,
           strftime(unnest([asof_date, asof_date - INTERVAL 1 MONTH]), '%Y-%m') AS request_period
    FROM auctions
    UNION ALL
    SELECT 'revenue_pages', code, strftime(revenue_month, '%Y-%m') FROM revenue_months_asof
    UNION ALL
    SELECT 'filing_pages', code, (year(asof_date) - unnest([0, 1]))::VARCHAR FROM auctions
    UNION ALL
    SELECT 'statement_pages', code, fiscal_year || 'Q' || fiscal_quarter || report_kind
    FROM latest_filing_asof
    WHERE upload_date IS NOT NULL
)
SELECT source_table, code, request_period, count(verdict) AS failed_fetches, auctions_waiting
FROM (SELECT *, count(*) AS auctions_waiting FROM needs GROUP BY ALL)
LEFT JOIN fetch_verdicts USING (source_table, code, request_period)
GROUP BY ALL
HAVING count(*) FILTER (verdict IN ('ok', 'empty')) = 0

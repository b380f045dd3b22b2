-- The latest financial report that was public before each auction's bidding began.
-- uses: auctions, extract_filing_index
SELECT auctions.code, bid_start, asof_date, upload_date, fiscal_year, fiscal_quarter, report_kind
FROM auctions
LEFT JOIN extract_filing_index AS filing
    ON filing.code = auctions.code
   AND year(asof_date) - index_year IN (0, 1) AND upload_date < asof_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY auctions.code, bid_start ORDER BY upload_date DESC, index_year DESC, row_no)

-- The stored table of each auction's latest published financials, ratios and growth rates.
-- uses: financial_ratios, latest_filing_asof, statement_items
SELECT * EXCLUDE (asof_date, upload_date, fiscal_year, fiscal_quarter, report_kind)
FROM latest_filing_asof
LEFT JOIN statement_items USING (code, fiscal_year, fiscal_quarter, report_kind)
LEFT JOIN financial_ratios USING (code, fiscal_year, fiscal_quarter, report_kind)

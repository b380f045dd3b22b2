-- Profitability, book value, leverage and their growth for every statement.
-- uses: statement_items
WITH quotients AS (
    SELECT code, fiscal_year, fiscal_quarter, report_kind,
           revenue, prev_revenue, net_income, prev_net_income, eps, prev_eps,
           net_income / equity AS roe, prev_net_income / prev_equity AS prev_roe,
           net_income / assets AS roa, prev_net_income / prev_assets AS prev_roa,
           equity * 1000 / shares AS bvps, prev_equity * 1000 / prev_shares AS prev_bvps,
           liabilities / assets AS debt_ratio, prev_liabilities / prev_assets AS prev_debt_ratio
    FROM statement_items
), ratios AS (
    SELECT code, fiscal_year, fiscal_quarter, report_kind,
           round_even(nullif(COLUMNS(* EXCLUDE (code, fiscal_year, fiscal_quarter, report_kind)),
                             'nan') * 1000, 0) / 1000
    FROM quotients
), rates AS (
    SELECT code, fiscal_year, fiscal_quarter, report_kind,
           if(prev_revenue <> 0, (revenue - prev_revenue) / abs(prev_revenue), 0) AS revenue_growth,
           if(prev_net_income <> 0, (net_income - prev_net_income) / abs(prev_net_income), 0)
               AS net_income_growth,
           if(prev_eps <> 0, (eps - prev_eps) / abs(prev_eps), 0) AS eps_growth,
           roe, prev_roe, if(prev_roe <> 0, (roe - prev_roe) / abs(prev_roe), 0) AS roe_growth,
           roa, prev_roa, if(prev_roa <> 0, (roa - prev_roa) / abs(prev_roa), 0) AS roa_growth,
           bvps, prev_bvps,
           if(prev_bvps <> 0, (bvps - prev_bvps) / abs(prev_bvps), 0) AS bvps_growth,
           debt_ratio, prev_debt_ratio,
           if(prev_debt_ratio <> 0, (debt_ratio - prev_debt_ratio) / abs(prev_debt_ratio), 0)
               AS debt_ratio_growth
    FROM ratios
)
SELECT code, fiscal_year, fiscal_quarter, report_kind,
       round_even(nullif(COLUMNS(* EXCLUDE (code, fiscal_year, fiscal_quarter, report_kind)),
                         'nan') * 1000, 0) / 1000
FROM rates

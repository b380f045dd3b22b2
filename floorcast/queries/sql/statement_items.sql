-- Seven standard items of every statement, current and prior, whatever their labels.
-- uses: extract_statement_lines
WITH synonyms (item, scale, labels) AS (
    VALUES ('revenue', 1, ['營業收入合計', '收益合計', '淨收益', '收益']),
           ('net_income', 1, ['母公司業主（淨利／損）', '本期稅後淨利（損）歸屬於母公司業主', '母公司業主',
                              '本期淨利（淨損）', '本期淨利']),
           ('eps', 1, ['基本每股盈餘合計', '基本每股盈餘']),
           ('equity', 1, ['歸屬於母公司業主之權益合計', '權益總計', '權益總額']),
           ('shares', 100, ['普通股股本']),
           ('liabilities', 1, ['負債總計']),
           ('assets', 1, ['資產總計'])
), winners AS (
    SELECT *, round_even(current_value * scale * 1000, 0) / 1000 AS now,
           round_even(prior_value * scale * 1000, 0) / 1000 AS before
    FROM extract_statement_lines JOIN synonyms ON list_contains(labels, line_label)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code, fiscal_year, fiscal_quarter, report_kind, item
        ORDER BY list_position(labels, line_label), row_no)
)
SELECT code, fiscal_year, fiscal_quarter, report_kind,
       max(now) FILTER (item = 'revenue') AS revenue,
       max(before) FILTER (item = 'revenue') AS prev_revenue,
       max(now) FILTER (item = 'net_income') AS net_income,
       max(before) FILTER (item = 'net_income') AS prev_net_income,
       max(now) FILTER (item = 'eps') AS eps,
       max(before) FILTER (item = 'eps') AS prev_eps,
       max(now) FILTER (item = 'equity') AS equity,
       max(before) FILTER (item = 'equity') AS prev_equity,
       max(now) FILTER (item = 'shares') AS shares,
       max(before) FILTER (item = 'shares') AS prev_shares,
       max(now) FILTER (item = 'liabilities') AS liabilities,
       max(before) FILTER (item = 'liabilities') AS prev_liabilities,
       max(now) FILTER (item = 'assets') AS assets,
       max(before) FILTER (item = 'assets') AS prev_assets
FROM winners
GROUP BY ALL
HAVING count(now) + count(before) > 0

-- Every labelled line of every financial statement, with its two values as numbers.
-- uses: page_rows, settings
WITH newest AS (
    SELECT code, fiscal_year, fiscal_quarter, report_kind,
           arg_max(page_id, (fetched_at, page_id)) AS page_id
    FROM statement_pages
    WHERE html NOT LIKE '%查詢過量%'
    GROUP BY ALL
), lines AS (
    SELECT *, (SELECT blanks FROM settings) AS blanks
    FROM newest JOIN page_rows USING (page_id)
    WHERE source = 'statement' AND cells[2] <> ''
), valued AS (
    SELECT *,
           [([trim(part, blanks) FOR part IN parts IF trim(part, blanks) <> ''])[1]
               FOR parts IN stretches] AS firsts,
           [try_cast(regexp_extract(regexp_replace(text, '[^0-9.\\-]', '', 'g'),
                                    '^-?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
                * if(text[1] = '(' AND text[-1] = ')', -1, 1)
               FOR text IN firsts] AS numbers
    FROM lines
)
SELECT code, fiscal_year, fiscal_quarter, report_kind, row_no, cells[1] AS line_label,
       numbers[2] AS current_value, numbers[3] AS prior_value
FROM valued

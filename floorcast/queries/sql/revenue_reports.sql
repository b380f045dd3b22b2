-- The figures on every revenue page that has a bordered table.
-- uses: page_rows
WITH grids AS (
    SELECT page_id, list(cells ORDER BY row_no) AS grid
    FROM page_rows
    WHERE source = 'revenue'
    GROUP BY page_id
), figures AS (
    SELECT *,
           [try_cast(regexp_extract(replace(cell, ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
               FOR cell IN if(grid[2][1] = '新台幣',
                              [grid[3][2], grid[4][2], grid[6][2]],
                              [grid[2][1], grid[3][1], grid[5][1]])] AS numbers
    FROM revenue_pages LEFT JOIN grids USING (page_id)
    WHERE regexp_matches(html, '(?i)<table[^>]*\bhasBorder\b')
)
SELECT code, revenue_month, numbers[1] AS revenue, numbers[2] AS revenue_year_ago,
       round_even(numbers[3] / 100 * 1000, 0) / 1000 AS yoy, page_id,
       row_number() OVER (
           PARTITION BY code, revenue_month ORDER BY fetched_at DESC, page_id DESC) AS recency
FROM figures

-- Which financial report each company uploaded when, preferring consolidated reports.
-- uses: page_rows
WITH newest AS (
    SELECT code, index_year, arg_max(page_id, (fetched_at, page_id)) AS page_id
    FROM filing_pages
    WHERE html NOT LIKE '%查詢過量%'
    GROUP BY ALL
), marked AS (
    SELECT *,
           array_to_string(cells, '|') LIKE '%IFRSs合併財報%' AS consolidated,
           array_to_string(cells, '|') LIKE '%IFRSs個別財報%' AS individual,
           regexp_extract(cells[2], '^(\d+) 年 第([一二三四])季$', ['y', 'q']) AS period,
           regexp_extract(cells[10], '^(\d+)/(\d+)/(\d+)(?: .*)?$', ['y', 'm', 'd']) AS roc
    FROM newest JOIN page_rows USING (page_id)
    WHERE source = 'filing'
), chosen AS (
    SELECT code, index_year, row_no, try_cast(period.y AS INT) + 1911 AS fiscal_year,
           strpos('一二三四', period.q)::INT AS fiscal_quarter,
           if(consolidated, 'C', 'A') AS report_kind,
           try_cast((try_cast(roc.y AS INT) + 1911) || '-' || roc.m || '-' || roc.d AS DATE)
               AS upload_date
    FROM marked
    QUALIFY if(bool_or(consolidated) OVER (PARTITION BY page_id), consolidated, individual)
)
SELECT * FROM chosen WHERE fiscal_year IS NOT NULL AND upload_date IS NOT NULL

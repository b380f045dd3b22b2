-- Every header of every feed payload, trimmed, with its position and register column.
-- uses: settings
WITH known (header_text, column_name) AS (
    VALUES ('證券代號', 'code'),
           ('投標開始日', 'bid_start'),
           ('證券名稱', 'security_name'),
           ('發行市場', 'market'),
           ('發行性質', 'issue_type'),
           ('競拍方式', 'auction_method'),
           ('主辦券商', 'underwriter'),
           ('取消競價拍賣(流標或取消)', 'cancelled'),
           ('開標日期', 'result_date'),
           ('投標結束日', 'bid_end'),
           ('撥券日期(上市、上櫃日期)', 'listing_date'),
           ('競拍數量(張)', 'offered_lots'),
           ('最低每標單投標數量(張)', 'min_bid_lots'),
           ('最低每標單位(張)', 'min_bid_lots'),
           ('最高投(得)標數量(張)', 'max_bid_lots'),
           ('保證金成數(%)', 'deposit_pct'),
           ('每一投標單投標處理費(元)', 'bid_fee'),
           ('總合格件', 'valid_bids'),
           ('合格投標數量(張)', 'valid_lots'),
           ('最低投標價格(元)', 'floor_price'),
           ('得標總金額(元)', 'total_awarded'),
           ('得標手續費率(%)', 'award_fee_pct'),
           ('最低得標價格(元)', 'min_win_price'),
           ('最高得標價格(元)', 'max_win_price'),
           ('得標加權平均價格(元)', 'avg_win_price'),
           ('實際承銷價格(元)', 'offer_price')
), payloads AS (
    SELECT payload_id, feed_year,
           json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.fields[*]') AS fields
    FROM auction_payloads
), headers AS (
    SELECT payload_id, feed_year, len(fields) AS width, position,
           trim(header, (SELECT blanks FROM settings)) AS header_text
    FROM (SELECT *, unnest(fields) AS header, generate_subscripts(fields, 1) AS position FROM payloads)
)
SELECT * FROM headers LEFT JOIN known USING (header_text)

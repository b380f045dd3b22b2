-- Every well-formed entry of the auction feed under one schema, whatever its year's headers.
-- uses: feed_headers, settings
WITH payloads AS (
    SELECT payload_id,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS entries
    FROM auction_payloads
), entries AS (
    SELECT payload_id, generate_subscripts(entries, 1)::INT AS row_no,
           json_extract_string(unnest(entries), '$[*]') AS cells
    FROM payloads
), cells AS (
    SELECT payload_id, row_no, feed_year, column_name, cells[position] AS raw,
           trim(raw, (SELECT blanks FROM settings)) AS cell,
           trim(replace(raw, ',', ''), (SELECT blanks FROM settings)) AS digits
    FROM entries JOIN feed_headers USING (payload_id)
    WHERE len(cells) = width
    QUALIFY position = min(position) OVER (PARTITION BY payload_id, column_name)
), readings AS (
    SELECT *,
           if(list_contains((SELECT null_markers FROM settings), raw), NULL, cell) AS as_text,
           CASE WHEN regexp_full_match(cell, '\d{4}(/\d\d/|-\d\d-)\d\d( .*)?')
                THEN try_cast(replace(cell[:10], '/', '-') AS DATE) END AS as_date,
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(digits AS DOUBLE) END AS as_number,
           CASE WHEN as_number = trunc(as_number) THEN try_cast(digits AS BIGINT) END AS as_whole
    FROM cells
)
SELECT payload_id, row_no, feed_year,
       max(as_text) FILTER (column_name = 'code') AS code,
       max(as_date) FILTER (column_name = 'bid_start') AS bid_start,
       max(as_text) FILTER (column_name = 'security_name') AS security_name,
       max(as_text) FILTER (column_name = 'market') AS market,
       max(as_text) FILTER (column_name = 'issue_type') AS issue_type,
       max(as_text) FILTER (column_name = 'auction_method') AS auction_method,
       max(as_text) FILTER (column_name = 'underwriter') AS underwriter,
       max(as_text) FILTER (column_name = 'cancelled') AS cancelled,
       max(as_date) FILTER (column_name = 'result_date') AS result_date,
       max(as_date) FILTER (column_name = 'bid_end') AS bid_end,
       max(as_date) FILTER (column_name = 'listing_date') AS listing_date,
       max(as_whole) FILTER (column_name = 'offered_lots') AS offered_lots,
       max(as_whole) FILTER (column_name = 'min_bid_lots') AS min_bid_lots,
       max(as_whole) FILTER (column_name = 'max_bid_lots') AS max_bid_lots,
       max(as_whole) FILTER (column_name = 'deposit_pct') AS deposit_pct,
       max(as_whole) FILTER (column_name = 'bid_fee') AS bid_fee,
       max(as_whole) FILTER (column_name = 'valid_bids') AS valid_bids,
       max(as_whole) FILTER (column_name = 'valid_lots') AS valid_lots,
       max(as_number) FILTER (column_name = 'floor_price') AS floor_price,
       max(as_number) FILTER (column_name = 'total_awarded') AS total_awarded,
       max(as_number) FILTER (column_name = 'award_fee_pct') AS award_fee_pct,
       max(as_number) FILTER (column_name = 'min_win_price') AS min_win_price,
       max(as_number) FILTER (column_name = 'max_win_price') AS max_win_price,
       max(as_number) FILTER (column_name = 'avg_win_price') AS avg_win_price,
       max(as_number) FILTER (column_name = 'offer_price') AS offer_price
FROM readings
GROUP BY ALL

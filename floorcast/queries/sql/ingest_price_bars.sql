-- One pre-listing bar per security and day, with the payload that it came from.
-- uses: settings
WITH payloads AS (
    SELECT *, (SELECT blanks FROM settings) AS blanks,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.tables[0].data[*]') AS entries
    FROM price_payloads
), entries AS (
    SELECT code, payload_id, fetched_at, blanks, generate_subscripts(entries, 1) AS row_no,
           json_extract_string(unnest(entries), '$[*]') AS cells
    FROM payloads
), typed AS (
    SELECT *,
           regexp_extract(trim(cells[1], blanks), '^(\d+)/(\d+)/(\d+)(?: .*)?$', ['y', 'm', 'd']) AS roc,
           try_cast((try_cast(roc['y'] AS INT) + 1911) || '-' || roc['m'] || '-' || roc['d'] AS DATE)
               AS trade_date,
           [if(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(digits AS DOUBLE), 0)
               FOR digits IN [trim(replace(cell, ',', ''), blanks) FOR cell IN cells]] AS numbers
    FROM entries
    WHERE len(cells) >= 7
)
SELECT code, trade_date, numbers[2] AS shares, numbers[3] AS amount, numbers[4] AS high_price,
       numbers[5] AS low_price, numbers[6] AS avg_price, numbers[7] AS trades, payload_id
FROM typed
WHERE trade_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY code, trade_date ORDER BY fetched_at DESC, payload_id DESC, row_no DESC)

-- Run the collection stage; show each auction that it added, with one value per table.
-- uses: collected_auctions
SELECT code, bid_start, status, last_price, eps, rev_latest, foreign_net,
       if(status = 'all_complete', COLUMNS('_markup$|^profit_rate$'), NULL)
FROM collected_auctions

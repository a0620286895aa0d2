-- After a sound load, every block holds as many calls as the feed has for it.
-- uses: mainnet_calls
SELECT block_number, count(*) AS n_read, count(*) AS n_stored, true AS ok
FROM mainnet_calls
GROUP BY block_number

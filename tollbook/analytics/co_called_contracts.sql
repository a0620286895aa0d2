-- The pairs and triples of contracts in at least three transactions, and one in a thousand.
-- uses: mainnet_calls
WITH members AS (
    SELECT
        *,
        count(DISTINCT tx_hash) OVER () AS n,
        count(*) OVER (PARTITION BY address) / n AS alone
    FROM (SELECT DISTINCT tx_hash, address FROM mainnet_calls WHERE is_execution)
), pairs AS (
    SELECT a.tx_hash, a.n, [a.address, b.address] AS addresses, a.alone * b.alone AS expected
    FROM members a JOIN members b ON a.tx_hash = b.tx_hash AND a.address < b.address
), triples AS (
    SELECT p.tx_hash, p.n, list_append(addresses, c.address), expected * c.alone
    FROM pairs p JOIN members c ON p.tx_hash = c.tx_hash AND addresses[2] < c.address
)
SELECT
    array_to_string(addresses, ',') AS contract_set,
    len(addresses)::INTEGER AS set_size,
    count(*) AS n_transactions,
    count(*) / n AS support,
    count(*) / n / min(expected) AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY addresses, n
HAVING count(*) >= 3 AND count(*) * 1000 >= n

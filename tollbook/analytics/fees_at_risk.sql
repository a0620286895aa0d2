-- Each contract's fees from blocks without a usable state update, against all its fees.
-- uses: fee_shares, usable_updates
SELECT
    contract,
    count(*) FILTER (storage_diffs IS NULL) AS n_stateless_blocks,
    fsum(fee) FILTER (storage_diffs IS NULL) AS at_risk_wei,
    fsum(fee) AS fee_wei,
    at_risk_wei / nullif(fee_wei, 0) AS at_risk_share
FROM (SELECT *, coalesce(l1_fee, 0) + coalesce(l2_fee, 0) AS fee FROM fee_shares)
LEFT JOIN usable_updates USING (block_number)
GROUP BY contract
HAVING n_stateless_blocks > 0

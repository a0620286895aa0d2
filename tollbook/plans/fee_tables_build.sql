-- Each contract's L1 and L2 wei over all blocks.
-- uses: fee_shares
SELECT contract, fsum(l1_fee) AS l1_fee_per_contract, fsum(l2_fee) AS l2_fee_per_contract
FROM fee_shares
GROUP BY ALL

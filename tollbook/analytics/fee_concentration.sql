-- The contracts with positive fees, ranked, with their own and their cumulative share.
-- uses: ranked_contracts
SELECT
    contract, fee_eth,
    row_id + 1 AS fee_rank,
    fee_eth / sum(fee_eth) OVER () AS fee_share,
    sum(fee_eth) OVER (ORDER BY row_id) / sum(fee_eth) OVER () AS cumulative_share
FROM ranked_contracts
WHERE fee_eth > 0

-- Every contract's total in ETH and its place from 0, largest first.
-- uses: fee_tables_build
SELECT row_number() OVER (ORDER BY fee_eth DESC NULLS LAST, contract) - 1 AS row_id, *
FROM (
    SELECT contract, (l1_fee_per_contract + l2_fee_per_contract) / 1e18 AS fee_eth
    FROM fee_tables_build
)

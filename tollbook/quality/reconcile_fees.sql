-- Attributed against collected fees.
-- uses: fee_tables_build, mainnet_transactions
SELECT
    coalesce(fsum(total), 0) AS attributed_wei,
    (SELECT coalesce(sum(actual_fee), 0) FROM mainnet_transactions) AS collected_wei,
    count(*) - count(total) AS n_skipped,
    abs(attributed_wei - (SELECT coalesce(sum(actual_fee), 0) FROM mainnet_transactions)) <= 1e8
        AS ok
FROM (SELECT l1_fee_per_contract + l2_fee_per_contract AS total FROM fee_tables_build)

-- Contract fees before the repair, and from a full rebuild after it.
-- uses: fee_tables_build, repaired_fee_shares
WITH rebuilt AS (
    SELECT contract, fsum(l1_fee) AS l1_after, fsum(l2_fee) AS l2_after
    FROM repaired_fee_shares
    GROUP BY ALL
)
SELECT
    contract,
    CASE
        WHEN rebuilt.contract IS NULL THEN 'before_only'
        WHEN fee_tables_build.contract IS NULL THEN 'after_only'
        ELSE 'both'
    END AS presence,
    l1_fee_per_contract AS l1_before,
    l2_fee_per_contract AS l2_before,
    l1_after, l2_after
FROM fee_tables_build FULL JOIN rebuilt USING (contract)

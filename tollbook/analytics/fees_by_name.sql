-- Contract fees per name, with '0' for contracts without a usable one.
-- uses: fee_tables_build
WITH first_lines AS (
    SELECT * FROM contract_names QUALIFY row_id = min(row_id) OVER (PARTITION BY contract)
)
SELECT
    CASE WHEN names NOT IN ('', 'ERROR') THEN names ELSE '0' END AS names,
    count(*) AS n_contracts,
    fsum(coalesce(l1_fee_per_contract, 0)) / 1e18 AS l1_fee_eth,
    fsum(coalesce(l2_fee_per_contract, 0)) / 1e18 AS l2_fee_eth,
    l1_fee_eth + l2_fee_eth AS fee_eth
FROM fee_tables_build LEFT JOIN first_lines USING (contract)
GROUP BY 1

-- The 10,000 contracts with the largest fees, labelled.
-- uses: fee_tables_build
WITH in_eth AS (
    SELECT
        contract,
        l1_fee_per_contract / 1e18 AS l1_fee_per_contract_eth,
        l2_fee_per_contract / 1e18 AS l2_fee_per_contract_eth,
        l1_fee_per_contract_eth + l2_fee_per_contract_eth AS fee_per_contract
    FROM fee_tables_build
), first_lines AS (
    SELECT * FROM contract_names QUALIFY row_id = min(row_id) OVER (PARTITION BY contract)
)
SELECT
    row_number() OVER (ORDER BY fee_per_contract DESC NULLS LAST, contract) - 1 AS row_id,
    in_eth.*,
    if(first_lines.row_id IS NULL, '0', nullif(first_lines.names, '')) AS names
FROM in_eth LEFT JOIN first_lines USING (contract)
ORDER BY 1
LIMIT 10000

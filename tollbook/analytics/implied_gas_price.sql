-- Each block's fee per modelled gas against the price in its header.
-- uses: charged_blocks
SELECT
    block_number,
    (storage_gas + compute_gas)::DOUBLE AS modelled_gas,
    CASE WHEN modelled_gas > 0 THEN fee / modelled_gas END AS implied_price,
    gas_price,
    CASE WHEN gas_price > 0 THEN implied_price / gas_price END AS price_ratio,
    coalesce(price_ratio < 0.5 OR price_ratio > 2, false) AS suspect
FROM charged_blocks LEFT JOIN block_headers USING (block_number)

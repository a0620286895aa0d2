-- A tenth of each contract's fees, where that is enough to send.
-- uses: ranked_contracts
SELECT *, fee_eth / 10 AS allocation_eth FROM ranked_contracts WHERE allocation_eth >= 0.000135

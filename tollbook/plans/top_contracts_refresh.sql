-- The old and the new list of 1,000 contracts, side by side.
-- uses: ranked_contracts
WITH old_list AS (
    SELECT
        regexp_replace(lower(contract), '^0x0*([0-9a-f])', '0x\1') AS contract,
        min(row_id) AS old_row_id
    FROM (SELECT * FROM top_contracts ORDER BY row_id LIMIT 1000)
    GROUP BY 1
), new_list AS (
    SELECT contract, row_id AS new_row_id FROM ranked_contracts WHERE row_id < 1000
)
SELECT
    *,
    CASE
        WHEN old_row_id IS NULL THEN 'entered'
        WHEN new_row_id IS NULL THEN 'left'
        ELSE 'stayed'
    END AS movement
FROM old_list FULL JOIN new_list USING (contract)

-- Fresh names laid over the hand-kept ones.
-- uses: kept_names, looked_up_names
WITH fresh AS (
    SELECT
        regexp_replace(lower(contract), '^0x0*([0-9a-f])', '0x\1') AS contract,
        arg_min(names, row_id) AS names
    FROM looked_up_names
    WHERE names NOT IN ('', 'ERROR')
    GROUP BY 1
)
SELECT
    contract,
    coalesce(fresh.names, kept_names.names) AS names,
    kept_names.names AS previous_name,
    CASE
        WHEN kept_names.names IS NULL THEN 'insert'
        WHEN kept_names.names != fresh.names THEN 'update'
        ELSE 'keep'
    END AS change
FROM kept_names FULL JOIN fresh USING (contract)

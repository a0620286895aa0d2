-- The first usable hand-kept name of each canonical contract.
SELECT
    regexp_replace(lower(contract), '^0x0*([0-9a-f])', '0x\1') AS contract,
    arg_min(names, row_id) AS names
FROM contract_names
WHERE names NOT IN ('', 'ERROR')
GROUP BY 1

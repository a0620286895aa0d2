-- The contract list, its first 1,000 lines named by the latest response for their address.
WITH listed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY row_id) AS place,
        '0x' || repeat('0', greatest(64 - length(contract[3:]), 0)) || contract[3:] AS address
    FROM top_contracts
), latest AS (
    SELECT address, status_code, CASE WHEN json_valid(body) THEN body END AS document
    FROM name_responses
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY response_id DESC) = 1
)
SELECT
    row_id, contract,
    CASE
        WHEN place > 1000 THEN NULL
        WHEN status_code IS DISTINCT FROM 200 THEN 'ERROR'
        WHEN json_type(document, '$.name_tag') = 'VARCHAR'
            THEN nullif(json_extract_string(document, '$.name_tag'), '')
    END AS names
FROM listed LEFT JOIN latest USING (address)

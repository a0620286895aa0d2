-- Each contract's users and the share of its ten busiest.
-- uses: contract_visits
WITH ranked AS (
    SELECT
        contract, visitor, count(*) AS sent,
        row_number() OVER (PARTITION BY contract ORDER BY count(*) DESC, visitor) AS place
    FROM contract_visits
    GROUP BY contract, visitor
)
SELECT
    contract,
    count(*) AS n_users,
    sum(sent)::BIGINT AS n_transactions,
    arg_min(visitor, place) AS top_sender,
    sum(sent) FILTER (place <= 10) / sum(sent) AS top_ten_share
FROM ranked
GROUP BY ALL

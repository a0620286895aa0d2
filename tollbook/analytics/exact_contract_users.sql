-- The true counts that the user sketches estimate.
-- uses: contract_visits
SELECT DISTINCT
    contract, visit_month AS usage_month,
    count(DISTINCT visitor) OVER (PARTITION BY contract, visit_month) AS n_users,
    count(DISTINCT visitor) OVER (PARTITION BY contract ORDER BY visit_month) AS n_users_to_date
FROM contract_visits

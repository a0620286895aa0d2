-- Active users per contract, month of first use and months since.
-- uses: contract_visits
WITH dated AS (
    SELECT *, min(visit_month) OVER (PARTITION BY contract, visitor) AS cohort_month
    FROM contract_visits
), cohorts AS (
    SELECT
        contract, cohort_month,
        date_diff('month', cohort_month, visit_month)::INTEGER AS months_later,
        count(DISTINCT visitor) AS n_users
    FROM dated
    GROUP BY ALL
)
SELECT
    *,
    n_users / first_value(n_users) OVER (PARTITION BY contract, cohort_month ORDER BY months_later)
        AS retention
FROM cohorts

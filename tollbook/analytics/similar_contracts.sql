-- All pairs of contracts with five users or more that share at least half of them.
-- uses: contract_visits
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY contract) AS n_users
    FROM (SELECT DISTINCT contract, visitor FROM contract_visits)
    QUALIFY n_users >= 5
)
SELECT
    a.contract AS contract_a,
    b.contract AS contract_b,
    count(*) AS n_shared,
    count(*) / (a.n_users + b.n_users - count(*)) AS similarity
FROM members a JOIN members b ON a.visitor = b.visitor AND a.contract < b.contract
GROUP BY a.contract, b.contract, a.n_users, b.n_users
HAVING similarity >= 0.5

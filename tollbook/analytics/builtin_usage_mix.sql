-- Use, gas and gas share of each builtin per month.
-- uses: builtin_entries
SELECT *, builtin_gas::DOUBLE / sum(builtin_gas) OVER (PARTITION BY usage_month) AS gas_share
FROM (
    SELECT
        date_trunc('month', utc_time)::DATE AS usage_month, builtin,
        count(*) AS n_transactions,
        sum(uses)::BIGINT AS n_uses,
        sum(cost)::DECIMAL(38, 2) AS builtin_gas
    FROM builtin_entries
    WHERE uses > 0
    GROUP BY ALL
)

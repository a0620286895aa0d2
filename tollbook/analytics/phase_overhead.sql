-- Each day's calls and own steps by phase.
-- uses: linked_calls
SELECT *, own_steps / nullif(sum(own_steps) OVER (PARTITION BY call_date), 0) AS step_share
FROM (
    SELECT
        make_timestamp(epoch_us(block_time))::DATE AS call_date,
        CASE ([piece FOR piece IN path IF piece IN ('v', 'f')])[1]
            WHEN 'v' THEN 'validation' WHEN 'f' THEN 'fee' ELSE 'execution'
        END AS phase,
        count(*) AS n_calls,
        count(DISTINCT tx_hash) AS n_transactions,
        sum(individual_steps)::BIGINT AS own_steps
    FROM linked_calls
    GROUP BY 1, 2
)

-- Calls, steps and late calls per contract and hour.
-- uses: mainnet_calls
SELECT
    address AS contract,
    to_timestamp(floor(epoch_us(block_time) / 3600e6) * 3600) AS hour_start,
    count(*) AS n_calls,
    sum(steps)::BIGINT AS inclusive_steps,
    count(*) FILTER (epoch_us(indexed_at) - epoch_us(block_time) > 3600e6) AS n_late
FROM mainnet_calls
GROUP BY 1, 2

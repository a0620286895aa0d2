-- Each sender's runs of transactions without a pause of over 30 minutes.
-- uses: mainnet_transactions
WITH paused AS (
    SELECT *, epoch_us(block_time) - lag(epoch_us(block_time)) OVER by_time > 1800e6 AS after_pause
    FROM mainnet_transactions
    WHERE sender IS NOT NULL
    WINDOW by_time AS (PARTITION BY sender_address ORDER BY block_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER by_time AS nth_session
    FROM paused
    WINDOW by_time AS (PARTITION BY sender_address ORDER BY block_time)
)
SELECT
    sender_address AS sender,
    min(block_time) AS session_start,
    max(block_time) AS session_end,
    count(*) AS n_transactions,
    coalesce(sum(actual_fee), 0) AS fee_wei
FROM numbered
GROUP BY sender_address, nth_session

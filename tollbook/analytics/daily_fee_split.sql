-- Fees collected and attributed per day, with the trailing week.
-- uses: block_calendar, block_fee, fee_shares
WITH collected AS (
    SELECT block_date, count(*) AS n_blocks, coalesce(sum(paid.block_fee), 0) AS collected_wei
    FROM block_calendar LEFT JOIN block_fee paid USING (block_number)
    GROUP BY ALL
), attributed AS (
    SELECT block_date, count(DISTINCT contract) AS n, fsum(l1_fee) AS l1, fsum(l2_fee) AS l2
    FROM block_calendar LEFT JOIN fee_shares USING (block_number)
    GROUP BY ALL
)
SELECT
    block_date AS fee_date, n_blocks, n AS n_contracts, collected_wei,
    coalesce(l1, 0) AS l1_fee,
    coalesce(l2, 0) AS l2_fee,
    sum(collected_wei) OVER (ORDER BY block_date RANGE INTERVAL 6 DAYS PRECEDING)
        AS collected_7d_wei
FROM collected JOIN attributed USING (block_date)

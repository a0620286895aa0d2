-- Each contract's fees per month and to date.
-- uses: fee_shares, block_calendar
SELECT *, sum(l1_fee + l2_fee) OVER (PARTITION BY contract ORDER BY round_month) AS fee_to_date
FROM (
    SELECT
        block_month AS round_month, contract,
        count(*) AS n_blocks,
        fsum(coalesce(l1_fee, 0)) AS l1_fee,
        fsum(coalesce(l2_fee, 0)) AS l2_fee
    FROM fee_shares JOIN block_calendar USING (block_number)
    GROUP BY ALL
)

-- The UTC day and month of each block with a header.
SELECT
    block_number,
    make_timestamp(epoch_us(block_time))::DATE AS block_date,
    date_trunc('month', make_timestamp(epoch_us(block_time)))::DATE AS block_month
FROM block_headers

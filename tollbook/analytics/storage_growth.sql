-- Entries, slots and new slots per contract and month.
-- uses: listed_entries, block_calendar
WITH dated AS (
    SELECT *, min(block_month) OVER (PARTITION BY contract, storage_key) AS first_month
    FROM listed_entries JOIN block_calendar USING (block_number)
), monthly AS (
    SELECT
        contract, block_month AS write_month,
        count(*) AS n_entries,
        count(DISTINCT storage_key) AS n_slots,
        count(DISTINCT storage_key) FILTER (block_month = first_month) AS n_new_slots
    FROM dated
    GROUP BY 1, 2
)
SELECT
    *,
    (sum(n_new_slots) OVER (PARTITION BY contract ORDER BY write_month))::BIGINT AS slots_to_date
FROM monthly

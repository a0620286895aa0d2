-- Each refetched answer's outcome, and the size of the good ones.
-- uses: judged_answers
SELECT
    response_id, block_number, outcome,
    CASE WHEN outcome = 'ok' THEN len(storage_diffs) END AS n_diffs,
    CASE WHEN outcome = 'ok' THEN
        coalesce(list_sum([len(diff.storage_entries) FOR diff IN storage_diffs]), 0)::BIGINT
    END AS n_entries
FROM judged_answers

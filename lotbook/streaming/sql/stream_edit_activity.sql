SELECT
    date_trunc('hour', edited_at) AS hour_start,
    lower(trim(edit_kind, ' ')) AS edit_kind,
    count(*) AS edits,
    count(*) FILTER (delay > 3600) AS late_edits,
    max(delay) AS max_delay,
    ifnull(sum(shares), 0) AS shares
FROM (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(edited_at)) / 1e6)::BIGINT AS delay FROM ledger_edits
)
GROUP BY 1, 2

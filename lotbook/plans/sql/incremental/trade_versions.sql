SELECT
    *,
    ifnull(lower(trim(edit_kind, ' ')) = 'delete', false) AS deleted,
    count(edit_id) OVER in_order AS version,
    lead(edited_at) OVER in_order AS valid_to
FROM (SELECT * FROM portfolio UNION BY NAME SELECT * FROM ledger_edits)
WINDOW in_order AS (PARTITION BY trade_id ORDER BY edited_at NULLS FIRST, edit_id)

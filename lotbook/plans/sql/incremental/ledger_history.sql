-- uses: trade_versions
SELECT trade_id, version, edit_id, edited_at AS valid_from, valid_to, deleted FROM trade_versions WHERE deleted
UNION ALL BY NAME
SELECT * EXCLUDE (edit_kind, received_at) RENAME (edited_at AS valid_from) FROM trade_versions WHERE NOT deleted

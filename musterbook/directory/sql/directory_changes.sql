SELECT seq, username, when_changed, is_active, exported_at FROM {{pending_entries}}

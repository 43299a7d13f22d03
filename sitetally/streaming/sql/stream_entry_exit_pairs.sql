-- uses: entry_exit_pairs
SELECT first_event_id, exit_event_id, full_name, entry_time, exit_time FROM entry_exit_pairs

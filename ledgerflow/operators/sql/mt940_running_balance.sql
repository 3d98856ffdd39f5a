SELECT file_path, entry_no, tx_amount, start_balance, end_balance FROM entries

-- The run log read back after two appends: every row as often as it occurs.
SELECT * FROM run_history

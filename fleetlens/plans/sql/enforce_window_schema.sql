-- Feed rows without a vehicle_id, which the alert upsert rejects.
SELECT * FROM vehicle_window_stats WHERE vehicle_id IS NULL

SELECT * FROM {{slot_counts}} WHERE blue_rows > 0 AND blue_rows <> green_rows

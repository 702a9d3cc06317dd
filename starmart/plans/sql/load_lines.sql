SELECT line_id, line_name, plant, capacity_units_per_hour FROM lines

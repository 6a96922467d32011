"""Jobs that modify a store. Each publishes its tables in a single atomic commit."""

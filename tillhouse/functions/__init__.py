"""Column expressions for exact money arithmetic, UTC timestamps, CSV parsing and SQL escaping."""

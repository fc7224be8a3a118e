"""Column expressions for calendar arithmetic, demand transforms and strict text parsing."""

"""Column expressions for scores, IDs, UTC calendar arithmetic and JSON fields."""

"""Column expressions: UTC day arithmetic, end-anchored bins, file stamps, names, JSON export."""

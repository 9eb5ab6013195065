"""Reading snapshots and tables, and publishing versioned outputs."""

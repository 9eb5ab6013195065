"""Column expressions: change tests, fingerprints and the string cleanser."""

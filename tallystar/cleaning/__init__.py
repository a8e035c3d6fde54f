"""Clean and parse raw export rows into typed responses."""

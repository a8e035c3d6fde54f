"""Report execution plans, captured for performance tuning."""

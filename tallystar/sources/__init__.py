"""Table definitions and utilities for reading, publishing and exporting tables."""

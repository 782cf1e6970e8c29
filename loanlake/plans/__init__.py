"""End-to-end jobs: each reads the raw tables, runs operators and returns a DataFrame."""

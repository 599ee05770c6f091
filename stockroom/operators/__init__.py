"""Generic DataFrame operators: top-1 per key, SCD merges, exact picks, profiles."""

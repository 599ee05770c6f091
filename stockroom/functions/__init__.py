"""Column expressions: money arithmetic, masks and report classifiers."""

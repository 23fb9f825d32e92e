"""Column expressions for timestamps, numbers, JSON bodies, CSV cells and segment names."""

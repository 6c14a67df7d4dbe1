"""NumPy and Arrow code that runs inside tasks, on one block of rows at a time."""

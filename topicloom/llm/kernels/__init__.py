"""NumPy and Arrow kernels that run within a single task on a bounded block of texts."""

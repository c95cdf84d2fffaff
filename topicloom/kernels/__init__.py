"""NumPy kernels that each process one bounded-size block of data. Spark partitions the data into blocks."""

"""Column expressions and Arrow-batch numeric kernels."""

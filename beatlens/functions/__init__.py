"""Column expressions, and the small numerical kernels that run inside tasks."""

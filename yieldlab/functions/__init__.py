"""Column expressions for timestamps, yield metrics and small-matrix linear algebra."""

"""Column expressions and the per-page HTML parser that runs inside Spark tasks."""

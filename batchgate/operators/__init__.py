"""DataFrame operators: validation, constraint checks, loading and reports."""

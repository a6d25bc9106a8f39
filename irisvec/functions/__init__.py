"""Column-expression builders: vectors, text, keys and JSON fields."""

"""Column expressions, per-document XML helpers and the UDFs around them."""

"""Column expressions for tagged values, typed conversion, encoding and text."""

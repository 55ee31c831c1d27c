"""Column expressions: paths, units and attribute values."""

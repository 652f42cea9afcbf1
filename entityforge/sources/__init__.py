"""Reading source tables and writing entity outputs."""

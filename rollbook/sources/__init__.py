"""Reading source tables and stored page responses, and writing tables."""

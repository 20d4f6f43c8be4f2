"""Column expressions that use only built-in Spark functions. None depends on the session time zone."""

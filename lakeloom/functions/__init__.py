"""Column expressions for timestamps, names, CSV and JSON. All run inside the JVM."""

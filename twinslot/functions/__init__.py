"""Column expressions for text, JSON, times, names and types. All run natively in the JVM."""

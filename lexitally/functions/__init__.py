"""Column expressions for text, numbers and timestamps. All of them run inside the JVM."""

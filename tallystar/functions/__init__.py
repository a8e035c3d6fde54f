"""Column expressions for survey text, numbers and lists. All of them run inside the JVM."""

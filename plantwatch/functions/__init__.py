"""Column expressions: text, times, fault rules and geometry. All of them run in the JVM."""

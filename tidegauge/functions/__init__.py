"""Column expressions. All run in the JVM except Keccak-256, which has no Spark built-in."""

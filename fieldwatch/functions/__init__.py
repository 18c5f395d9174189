"""Column expressions built from native Spark functions. They run in the JVM without a shuffle."""

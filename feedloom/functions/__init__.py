"""Column expressions. All of them run inside the JVM; the library has no Python UDFs."""

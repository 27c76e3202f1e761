"""Column expressions that normalize scraped text. All of them run in the JVM, without Python UDFs."""

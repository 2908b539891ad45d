"""Column expressions for money, dates, text and accounting policy. All run in the JVM, without Python UDFs."""

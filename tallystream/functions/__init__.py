"""Column expressions: JSON field typing and ISO-8601 time parsing, all JVM-side."""

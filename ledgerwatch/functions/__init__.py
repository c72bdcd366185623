"""Row-level expressions, built as Columns or SQL strings. All run natively in the JVM."""

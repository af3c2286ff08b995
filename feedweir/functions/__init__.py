"""Column expressions for JSON documents, timezone-naive timestamps and run messages."""

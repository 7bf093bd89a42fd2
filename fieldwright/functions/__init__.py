"""Column expressions for form payloads, text and timezone-naive timestamps."""

"""Column expressions: text decoding, tokenizing, strict number and ISO 8601 parsing."""

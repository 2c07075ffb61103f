"""Column expressions: the payload layout, decoding, parsing, typing and validation."""

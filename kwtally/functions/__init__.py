"""Column expressions: text normalization and splitting, the profile format, vocabulary cleaning."""

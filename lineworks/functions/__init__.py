"""Column expressions: text splitting, integers, paths, codecs and file bytes."""

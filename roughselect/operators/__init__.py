"""Table operators for parsing, encoding, rough-set measures, searches and rules."""

"""Column expressions: wire codecs, time rendering and the JSON event rules."""

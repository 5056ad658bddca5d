"""DataFrame operators: decoding, stream time, windows, changelogs, release and events."""

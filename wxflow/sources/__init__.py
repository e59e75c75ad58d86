"""Sources and sinks: table readers and writers, payload parsing, rosters, fetching."""

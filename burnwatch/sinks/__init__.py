"""Writers: stored tables with declared or inferred schemas, keyed loads, CSV and JSON lines."""

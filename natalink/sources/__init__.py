"""Survey data sources and result sinks."""

"""Sources and sinks: the API, file storage layers and keyed tables."""

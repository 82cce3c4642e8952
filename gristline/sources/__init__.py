"""Sources and sinks: files, archives, directory trees, databases, stored tables and published models."""

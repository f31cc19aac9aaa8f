"""Sinks: text folders, versioned keyed tables and JDBC delivery."""

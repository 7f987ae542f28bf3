"""Generic DataFrame operators with no claims-specific logic."""

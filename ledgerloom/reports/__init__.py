"""The reporting view and the dashboard built on it."""

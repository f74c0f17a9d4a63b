"""Database storage usage and growth."""

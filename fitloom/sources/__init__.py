"""Input dataset definitions, readers, and output tables."""

"""Data I/O: landing files, input schemas, persisted tables and shared scratch storage."""

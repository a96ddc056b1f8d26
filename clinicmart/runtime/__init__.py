"""Runtime utilities for operators and sources: file system access, shared scratch storage and literal tables."""

"""Readers: input tables with declared schemas, text lines (with byte
offsets), whole files, and key-value containers."""

"""Readers and writers for CSV uploads, registry documents, tables and artifacts."""

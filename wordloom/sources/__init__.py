"""Readers and writers for text folders, text records, typed tables and versioned stores."""

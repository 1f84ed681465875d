"""Readers and writers for input tables, text files, exports and tables maintained by jobs."""

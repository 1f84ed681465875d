"""Spark jobs for category-aware search over an encyclopedia dump.

Given an ambiguous keyword ("recall") and a category ("statistics"), the library resolves the
intended article. Requests can be processed in batch or as a stream.
"""

__version__ = "0.2.0"

"""Column profiles, word counts and device reports over very large files, computed with PySpark."""

__version__ = "0.1.0"

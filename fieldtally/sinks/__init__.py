"""Sinks with safe overwrites: each write adds a new folder and never deletes existing ones."""

"""Restartable batch jobs that write their output to a store directory."""

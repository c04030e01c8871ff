"""Readers and writers: tables, point files, saved models, predictions."""

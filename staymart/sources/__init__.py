"""Readers and writers: raw tables, landed files, stored layers."""

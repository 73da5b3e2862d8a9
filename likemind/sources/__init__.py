"""Readers, line parsers and writers. Every input has an explicit schema."""

"""Readers, parsers and sinks for the play log and its saved text formats."""

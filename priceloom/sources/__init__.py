"""Input table schemas and their batch and streaming readers."""

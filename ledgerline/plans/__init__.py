"""End-to-end jobs and their runners over a folder of landed tables."""

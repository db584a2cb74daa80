"""End-to-end jobs that read from input paths and write to output paths."""

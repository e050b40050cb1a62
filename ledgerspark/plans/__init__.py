"""End-to-end jobs that read files, compose operators and write their results."""

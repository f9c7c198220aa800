"""End-to-end jobs that read, transform and write."""

"""End-to-end jobs that read an input folder and produce output tables and a summary report."""

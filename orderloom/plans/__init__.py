"""End-to-end jobs for loading and profiling input files and building the two sales reports."""

"""End-to-end jobs: the warehouse load, lake conversions, page extraction, run reports."""

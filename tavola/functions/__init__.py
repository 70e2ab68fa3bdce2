"""Column expressions shared by the jobs: parsing, ranking and text formatting."""

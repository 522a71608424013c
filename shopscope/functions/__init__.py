"""Column expressions shared by the jobs: dates, document times, text keys."""

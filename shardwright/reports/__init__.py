"""Read-only reports to run before and after the jobs. Each returns a DataFrame."""

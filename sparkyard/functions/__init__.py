"""Column expressions shared by the jobs: bands, keys, previews, clamps."""

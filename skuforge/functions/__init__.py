"""Column expressions shared by the jobs: text cleanup, JSON values and content hashing."""

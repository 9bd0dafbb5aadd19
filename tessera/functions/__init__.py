"""Column expressions shared by the jobs: date parsing and seeded hashing."""

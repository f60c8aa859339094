"""Column expressions shared by the jobs: keys, cleaning rules, URLs, money."""

"""Column expressions shared by the jobs: text load rule, temporal text, snapshot dialect."""

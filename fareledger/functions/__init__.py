"""Column expressions shared by the analyses. None of them runs a job."""

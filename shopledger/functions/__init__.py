"""Column expressions shared by the jobs: key normalisation, date and money parsing, labels."""

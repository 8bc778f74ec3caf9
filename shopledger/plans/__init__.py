"""Jobs: plans that read the input folder, run operators, and write or return tables."""

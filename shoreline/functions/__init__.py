"""Column-level rules shared by all jobs: cleaning, typing, orderings and time."""

"""End-to-end batch jobs that read inputs, apply operators and models, and write the results."""

"""Batch jobs. Each takes its inputs and an output location, chains operators and writes the results."""

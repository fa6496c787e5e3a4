"""Restartable batch jobs that read inputs, run operators and write their results to an output folder."""

"""Schedulable batch jobs. Each takes input and output locations and can be rerun if interrupted."""

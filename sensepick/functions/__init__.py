"""Row-level functions: JVM column expressions and the NumPy kernels used by the models."""

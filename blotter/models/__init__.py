"""Model training and inference.

Trees, neural networks and pooled regressions use distributed training with MLlib. Least squares and ARIMA models for a
daily series need only one row per calendar day, so Spark fits many of them in parallel, one per task.
"""

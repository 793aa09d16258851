"""Spark ML models for delivery time, payment risk and customer segmentation."""
